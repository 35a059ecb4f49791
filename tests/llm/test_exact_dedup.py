import hashlib
import re
from collections import defaultdict

import pytest

from millgauge.llm import queries
from millgauge.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from millgauge.llm.statements import EXACT_DUPLICATES_SQL
from tests.helpers import assert_same_rows, rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    sort_records,
    prose,
    smallest,
    collect_sorted_tuples,
)

RECORDS = [
    *EDGE_CASE_ROWS,
    *enumerate(
        [
            "a b",
            "a \t\n b",
            "a\x0bb",
            " a b",
            "\na  b",
            "A b",
            "a\N{NO-BREAK SPACE}b",
            " ",
            LONG_TEXT + "!",
        ]
    ),
    *((100 + i, prose(i % 400, 5)) for i in range(600)),
    (None, "a b"),
    (50, LONG_TEXT.replace("\n", "  ")),
]


def plain(text):
    return re.sub("[ \t-\r]+", " ", text or "")


def expected_duplicate_groups():
    ids_by_text = defaultdict(list)
    for doc_id, text in RECORDS:
        ids_by_text[plain(text)].append(doc_id)
    return ids_by_text


def test_query_matches_reference_sql_and_uses_no_python_udfs(
    spark, data_dir, sql, written_plans
):
    result_df = queries.exact_dedup(spark, data_dir)
    assert_same_rows(rows(result_df), sql(EXACT_DUPLICATES_SQL))
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*written_plans, get_executed_plan(result_df)])
    )


@pytest.mark.parametrize("hash_bytes", [16, 1])
def test_groups_are_exact_despite_hash_collisions(spark, hash_bytes):
    expected = [
        (
            doc_id,
            smallest(ids),
            len(ids),
            doc_id == smallest(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in expected_duplicate_groups().items()
        for doc_id in ids
    ]
    assert collect_sorted_tuples(
        find_exact_duplicate_groups(documents(spark, RECORDS), hash_bytes=hash_bytes)
    ) == sort_records(expected)


@pytest.mark.parametrize("hash_bytes", [16, 1])
def test_keeps_exactly_one_unmodified_row_per_group(spark, hash_bytes):
    docs_df = documents(spark, RECORDS)
    deduplicated_df = drop_exact_duplicates(docs_df, hash_bytes=hash_bytes)
    actual = collect_sorted_tuples(deduplicated_df, "doc_id", "text")
    assert deduplicated_df.columns == docs_df.columns and set(actual) <= set(RECORDS)
    expected = sort_records(
        (smallest(ids), text) for text, ids in expected_duplicate_groups().items()
    )
    assert sort_records((doc_id, plain(text)) for doc_id, text in actual) == expected


def test_result_is_unchanged_with_broadcast_disabled(spark, monkeypatch):
    expected = collect_sorted_tuples(
        find_exact_duplicate_groups(documents(spark, RECORDS))
    )
    monkeypatch.setattr("millgauge.operators.groups.MAX_BROADCAST_BYTES", -1)
    assert (
        collect_sorted_tuples(find_exact_duplicate_groups(documents(spark, RECORDS)))
        == expected
    )


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).isEmpty()
