import random
import re

import pyarrow as pa
import pytest

from millgauge.llm import queries
from millgauge.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    compute_winnowed_runs,
)
from millgauge.llm.statements import BENCHMARK_OVERLAP_SQL
from millgauge.llm.words import NOT_ALPHANUMERIC, TokenisedTexts
from tests.helpers import assert_same_rows, rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_records,
    prose,
    collect_sorted_tuples,
)

BENCHMARK_ITEMS = [
    (1, prose("first", 30)),
    (1, prose("first", 30)),
    (2, "Twelve words: " + prose("first", 10)),
    (3, "Short, ITEM!"),
    (4, "Ünïcödé"),
    (5, None),
    (6, "?!"),
    (7, "la " * 14),
    (8, LONG_TEXT[-90:]),
    (9, prose("two texts", 12)),
    (None, prose("no id", 11)),
]
RECORDS = [
    *EDGE_CASE_ROWS,
    (1, "before " + prose("first", 9) + " after"),
    (2, "before " + prose("first", 10).upper().replace(" ", ";\n") + " after"),
    (3, f"{prose('first', 30)} gap {prose('first', 12)} short item"),
    (4, "short items ünïcödé"),
    (5, "la " * 500),
    (6, "short"),
    (7, "item"),
]


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_overlap(records, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in records:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            matched_ids - {None}
        )


def compute_overlap(spark, records, items, **options):
    benchmark_df = documents(spark, items, "item_id long, text string")
    results = []
    for row in compute_benchmark_overlap(
        documents(spark, records), benchmark_df, **options
    ).collect():
        assert all(
            first.end < second.start for first, second in zip(row.spans, row.spans[1:])
        )
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        results.append(
            (row.doc_id, row.n_words, row.n_hit, hit_positions, row.item_ids)
        )
    return sort_records(results)


def test_query_matches_reference_sql(spark, data_dir, sql):
    expected = sql(BENCHMARK_OVERLAP_SQL)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(rows(queries.decontamination(spark, data_dir)), expected)


def test_edge_case_documents_and_items_match_brute_force(spark):
    assert compute_overlap(spark, RECORDS, BENCHMARK_ITEMS) == sort_records(
        brute_force_overlap(RECORDS, BENCHMARK_ITEMS, 10)
    )


@pytest.mark.parametrize("window, gram", [(6, 1), (6, 3), (4, 9)])
def test_finds_all_windows_with_hash_ties_and_saturated_bloom_filter(
    spark, monkeypatch, window, gram
):
    monkeypatch.setattr("millgauge.llm.bloom._MAX_SLOTS", 1)
    rng = random.Random(gram)
    records = [(i, prose(i, rng.randrange(60), vocabulary=4)) for i in range(120)]
    items = [
        (i, prose(f"item {i}", rng.randrange(3, 14), vocabulary=4)) for i in range(20)
    ]
    assert compute_overlap(
        spark, records, items, window=window, gram=gram
    ) == sort_records(brute_force_overlap(records, items, window))


def test_winnowing_fingerprint_density_is_two_sevenths():
    tokenised = TokenisedTexts(pa.array([LONG_TEXT]), NOT_ALPHANUMERIC)
    assert len(compute_winnowed_runs(tokenised, 10, 5)[0]) / tokenised.counts[
        0
    ] == pytest.approx(2 / 7, abs=0.01)


def test_drops_only_contaminated_row_when_ids_are_duplicated(spark):
    benchmark_df = documents(spark, BENCHMARK_ITEMS, "item_id long, text string")
    clean_records = [
        record
        for record, overlap in zip(
            RECORDS, brute_force_overlap(RECORDS, BENCHMARK_ITEMS, 10)
        )
        if not overlap[2]
    ]
    assert collect_sorted_tuples(
        drop_contaminated(documents(spark, RECORDS), benchmark_df), "doc_id", "text"
    ) == sort_records(clean_records)


def test_empty_tables(spark):
    assert compute_overlap(spark, [], BENCHMARK_ITEMS) == []
    assert compute_overlap(spark, RECORDS, []) == sort_records(
        brute_force_overlap(RECORDS, [], 10)
    )
