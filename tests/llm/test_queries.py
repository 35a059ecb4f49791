"""Check full-table query output against pure-Python references, using the sample tables plus edge-case rows."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from millgauge.llm import queries
from tests.helpers import write_tables
from tests.llm.samples import sort_records, prose, read_records, collect_sorted_tuples


@pytest.fixture(scope="module")
def tables(tiny_dir, tmp_path_factory):
    items = read_records(tiny_dir, "benchmark", "item_id", "text")
    items[0] = (items[0][0], "Short item?")
    edge_case_texts = [
        None,
        "",
        " \n",
        " ",
        "a  b",
        "a\tb",
        "A b",
        "x SHORT-item y",
        " ".join(text for _, text in items[:12]),
    ]
    docs = read_records(tiny_dir, "documents", "doc_id", "text") + list(
        enumerate(edge_case_texts, 10**6)
    )
    duplicate_payloads = [
        None,
        "",
        *["é" * 50, "x" * 99, f"<p>{prose(1, 80)}\r\n\r\nWARC/1.1"] * 3,
    ]
    pages = read_records(tiny_dir, "pages", "page_id", "html") + list(
        enumerate(duplicate_payloads, 10**6)
    )
    input_dir = write_tables(
        tmp_path_factory.mktemp("corpus"),
        tiny_dir,
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in docs],
        benchmark=[{"item_id": item_id, "text": text} for item_id, text in items],
        pages=[{"page_id": page_id, "html": html} for page_id, html in pages],
    )
    return input_dir, docs, items, pages


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def group_ids_by_value(records):
    groups = defaultdict(list)
    for record_id, value in sorted(records):
        groups[value].append(record_id)
    return groups.items()


def test_exact_dedup_matches_reference(spark, tables):
    input_dir, docs, *_ = tables
    groups = group_ids_by_value(
        (doc_id, re.sub("[ \t-\r]+", " ", text or "")) for doc_id, text in docs
    )
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256_hex(text))
        for text, ids in groups
        for doc_id in ids
    ]
    assert collect_sorted_tuples(queries.exact_dedup(spark, input_dir)) == sort_records(
        expected
    )


def test_decontamination_matches_reference(spark, tables):
    def tokenise(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    (input_dir, docs, items, _), item_ids_by_ngram, expected = (
        tables,
        defaultdict(set),
        [],
    )
    for item_id, tokens in ((item_id, tokenise(text)) for item_id, text in items):
        for start in range(max(len(tokens) - 9, bool(tokens))):
            item_ids_by_ngram[tokens[start : start + 10]].add(str(item_id))
    for doc_id, tokens in ((doc_id, tokenise(text)) for doc_id, text in docs):
        spans = [
            (start, start + size)
            for size in range(1, 11)
            for start in range(len(tokens) - size + 1)
        ]
        spans = [
            (start, end)
            for start, end in spans
            if tokens[start:end] in item_ids_by_ngram
        ]
        hit_positions = {position for span in spans for position in range(*span)}
        matched_ids = sorted(
            {
                item_id
                for start, end in spans
                for item_id in item_ids_by_ngram[tokens[start:end]]
            }
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                len(matched_ids),
                sha256_hex(",".join(matched_ids)),
                bool(hit_positions),
            )
        )
    assert (
        collect_sorted_tuples(queries.decontamination(spark, input_dir))
        == sort_records(expected)
        and expected[-1][3] >= 12
    )


def test_warc_revisit_records_match_reference(spark, tables):
    input_dir, *_, pages = tables
    expected = []
    for html, ids in group_ids_by_value(
        (page_id, html or "") for page_id, html in pages
    ):
        for page_id in ids:
            record = (
                ("revisit", ids[0])
                if page_id != ids[0] and len(html.encode()) >= 100
                else ("response", None)
            )
            expected.append((page_id, len(html.encode()), sha256_hex(html), *record))
    assert collect_sorted_tuples(
        queries.warc_round_trip(spark, input_dir)
    ) == sort_records(expected)
