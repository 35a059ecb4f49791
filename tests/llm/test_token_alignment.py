from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millgauge.llm import queries, token_alignment, token_groups
from millgauge.llm.perfect_hash import PerfectHash
from millgauge.llm.token_alignment import align_tokens, count_links, parse_groups
from millgauge.llm.token_groups import TokenizerPair
from millgauge.operators.dense_sums import tree_sum
from tests.llm.samples import (
    KOREAN_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_records,
    read_records,
    collect_sorted_tuples,
)

# Synthetic texts covering edge cases of both tokenizers.
EDGE_CASE_TEXTS = [
    "<|endoftext|> and <s> or </s> <unk> <0x41> are plain text",
    "it's they'll we'VE 'quoted'\n's",
    "a  b   c\n\n\nd \n e\r\nf;\r\n\tg    ",
    " leading, trailing ",
    "a block \N{LOWER ONE EIGHTH BLOCK} comes back as a space",
    "x\N{NO-BREAK SPACE}\N{NO-BREAK SPACE}, y \N{NO-BREAK SPACE} \N{NO-BREAK SPACE} z",
    "1234567890 3.14, ﬁ①",
    KOREAN_TEXT,
]


@cache
def tokenizers():
    pair = TokenizerPair.default()
    byte_level = Tokenizer.from_file(pair.byte_level_path)
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=pair.sentencepiece_path)


@cache
def aligner():
    return TokenizerPair.default().aligner()


def reference_token_groups(text):
    """Return the aligned token groups of a text, encoded without chunking."""
    if not text:
        return []
    a, b = tokenizers()
    encoded = a.encode(" " + text, add_special_tokens=False)
    b_ids = b.encode(text)
    pieces = [
        (
            bytes([int(b.id_to_piece(b_id)[1:-1], 16)])
            if b.is_byte(b_id)
            else b.id_to_piece(b_id).replace("▁", " ").encode()
        )
        for b_id in b_ids
    ]
    if b"".join(pieces) != f" {text}".encode():
        return []
    a_ends = {
        end: count
        for count, end in enumerate(accumulate(map(len, encoded.tokens), initial=0))
    }
    b_ends = {
        end: count for count, end in enumerate(accumulate(map(len, pieces), initial=0))
    }
    spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    a_ids = encoded.ids
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in spans
    ]


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_alignment(records):
    grouped = [(doc_id, reference_token_groups(text)) for doc_id, text in records]
    counts = Counter((a[-1], b[-1]) for _, groups in grouped for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return counts, [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            serialize_groups(groups),
            [counts[a[-1], b[-1]] for a, b in groups],
            [counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups],
        )
        for doc_id, groups in grouped
    ]


def compute_chunked_groups(texts, custom_aligner=None):
    chunks, order, offsets = (custom_aligner or aligner()).align(
        pa.array(texts, pa.string())
    )
    groups = chunks["groups"].take(order).to_pylist()
    return [";".join(groups[start:end]) for start, end in pairwise(offsets)]


@pytest.mark.parametrize("chunk_wise", [True, False])
def test_edge_case_alignment_matches_reference(spark, chunk_wise):
    records = [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS]
    docs = documents(spark, records)
    links = count_links(docs, replace(TokenizerPair.default(), chunk_wise=chunk_wise))
    counts, expected = reference_alignment(records)
    assert collect_sorted_tuples(align_tokens(docs, links)) == sort_records(expected)
    assert {
        (a, b): count for a, b, count, _ in collect_sorted_tuples(links.as_table(spark))
    } == counts
    assert expected[4][1:] == (0, 0, "", [], [])


def test_alignment_query_matches_reference(spark, tiny_dir):
    _, aligned = reference_alignment(
        read_records(tiny_dir, "documents", "doc_id", "text")
    )
    expected = [
        (
            *doc_fields,
            len(counts),
            len(counts),
            sum(is_best),
            sum(counts),
            groups and sha256(groups.encode()).hexdigest(),
        )
        for *doc_fields, groups, counts, is_best in aligned
    ]
    assert collect_sorted_tuples(
        queries.token_alignment(spark, tiny_dir)
    ) == sort_records(expected)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*" \n\r\t\v.,;'\"()-_1as\x85\xa0é▁한\x1c\u3000", "  ", "the", "ll", "\n\n"]
        )
    )
)
def test_chunking_preserves_tokens(parts):
    text = "".join(parts)
    assert compute_chunked_groups(["", text, text[::-1]]) == [
        serialize_groups(reference_token_groups(sample))
        for sample in ("", text, text[::-1])
    ]


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(token_groups, "_MEMO_BYTES", 500)
    small_cache_aligner = TokenizerPair.default().aligner()
    for text in EDGE_CASE_TEXTS * 2:
        assert compute_chunked_groups([text], small_cache_aligner) == [
            serialize_groups(reference_token_groups(text))
        ]


def test_unseen_pairs_have_zero_count(spark):
    links = count_links(documents(spark, [(1, "the cat"), (2, "the")]))
    aligned_df = align_tokens(
        documents(spark, [("x", "the dog")], "name string, body string"),
        links,
        "name",
        "body",
    )
    assert collect_sorted_tuples(aligned_df, "name", "link_counts", "link_is_best") == [
        ("x", [2, 0], [True, False])
    ]


def test_parse_groups_returns_token_ids(spark):
    docs = documents(spark, [(1, "Untokenizable words"), (2, None)])
    parsed_df = align_tokens(docs, count_links(docs)).select(
        "doc_id", parse_groups("groups")
    )
    assert collect_sorted_tuples(parsed_df) == [
        (1, reference_token_groups("Untokenizable words")),
        (2, []),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    links = count_links(docs)
    assert (
        collect_sorted_tuples(align_tokens(docs, links))
        == collect_sorted_tuples(links.as_table(spark))
        == []
    )


def test_rejects_vocabularies_exceeding_max_pairs(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "MAX_PAIRS", aligner().possible_links() - 1)
    with pytest.raises(ValueError, match="may be broadcast"):
        count_links(documents(spark, []))


@pytest.mark.parametrize("size", [0, 1, 2, 63, 50_000])
def test_hash_is_minimal_perfect_and_detects_unknown_keys(size):
    keys = np.random.default_rng(size).permutation(np.arange(-size, size)) * 2**33
    index = PerfectHash(keys[:size])
    assert sorted(index.slots(keys[:size])) == list(range(size))
    assert np.array_equal(index.keys[index.slots(keys[:size])], keys[:size])
    assert (index.slots(keys[size:]) == -1).all()


def test_tree_sum_aggregates_vectors_across_partitions(spark):
    def add_batch(acc, batch):
        np.add.at(acc, batch["id"].to_numpy() % 7, 1)

    assert (
        tree_sum(spark.range(700, numPartitions=40), add_batch, 7).tolist() == [100] * 7
    )
