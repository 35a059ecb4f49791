import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millgauge.llm import queries
from millgauge.llm.packing import pack_documents, assemble_sequences
from millgauge.llm.packing_patterns import (
    SumIndex,
    plan_best_fit_patterns,
    plan_patterns,
)
from millgauge.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from millgauge.llm.tokens import Vocabulary
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_records,
    prose,
    read_records,
    collect_sorted_tuples,
)

RECORDS = [
    *EDGE_CASE_ROWS,
    *((i, prose(i, i % 90)) for i in range(200)),
    (300, "a " * 127),
]
length_counts = st.dictionaries(st.integers(1, 40), st.integers(1, 9), max_size=12)


def encode_records(records, vocabulary=None):
    tokenizer = Tokenizer.from_file((vocabulary or Vocabulary.default()).path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text in records
    ]


def assert_packed(pieces, records, capacity):
    """Assert that the pieces match the records and are packed contiguously. Return the number of sequences."""
    expected = []
    for (doc_id, _), ids in zip(records, encode_records(records)):
        ids = np.array([*ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            expected.append(
                (doc_id, piece_index, start, len(piece_ids), zlib.crc32(piece_ids))
            )
    assert sort_records(tuple(row)[:5] for row in pieces) == sort_records(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_word_wise_encoding_matches_full_text_encoding(spark, monkeypatch):
    monkeypatch.setattr("millgauge.llm.tokens._MEMO_BYTES", 4000)
    parts = [
        *" \t\n\x0b\x1c\x85\xa0aAé'sß1.İΣ😀한\x00",
        "\N{COMBINING ACUTE ACCENT}",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    encoder = Vocabulary.default().encoder(spark).value
    records = [
        (0, "".join(rng.choices(parts, k=rng.randrange(25)))) for _ in range(2000)
    ]
    actual = []
    for start in range(0, len(records), 50):
        ids, offsets = encoder.encode(
            pa.array([text for _, text in records])[start : start + 50]
        )
        actual += [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == encode_records(records)


@pytest.mark.parametrize(
    "name, word_wise", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_histogram_totals_quantiles_and_truncation_match_numpy(spark, name, word_wise):
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name), word_wise)
    lengths = np.array(sorted(map(len, encode_records(RECORDS, vocabulary))))
    histogram = compute_length_histogram(documents(spark, RECORDS), vocabulary)
    histogram_rows = histogram.collect()
    assert {row.n_tokens: row.n_docs for row in histogram_rows} == Counter(
        lengths.tolist()
    )
    for row in histogram_rows:
        assert (row.total_docs, row.total_tokens) == (len(lengths), lengths.sum())
        assert row.truncated_tokens == lengths.clip(max=row.n_tokens).sum()
        assert row.quantile == pytest.approx((lengths <= row.n_tokens).mean())
    limits = [0, 1, 50, 127, 2048, 9000, 10**7]
    probabilities = [0.0, 0.01, 0.5, 0.999, 1.0]
    retained_tokens = {limit: lengths.clip(max=limit).sum() for limit in limits}
    totals = [
        (
            limit,
            (lengths > limit).sum(),
            retained_tokens[limit],
            lengths.sum() - retained_tokens[limit],
        )
        for limit in limits
    ]
    assert sorted(compute_truncation_totals(histogram, limits).collect()) == totals
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert sorted(compute_length_quantiles(histogram, probabilities).collect()) == list(
        zip(probabilities, quantiles)
    )


def test_limit_below_min_length_truncates_all_documents(spark):
    histogram = compute_length_histogram(
        documents(spark, [(1, "a b c"), (2, "a b c d")])
    )
    assert collect_sorted_tuples(compute_truncation_totals(histogram, [2])) == [
        (2, 2, 4, 3)
    ]


def test_count_query_covers_all_documents(spark, tiny_dir):
    lengths = Counter(
        map(len, encode_records(read_records(tiny_dir, "documents", "doc_id", "text")))
    )
    assert collect_sorted_tuples(
        queries.token_counts(spark, tiny_dir), "n_tokens", "n_docs"
    ) == sort_records(lengths.items())


def test_packing_query_is_within_one_sequence_of_lower_bound(spark, data_dir):
    pieces = queries.packing(spark, data_dir).collect()
    num_sequences = assert_packed(
        pieces, read_records(data_dir, "documents", "doc_id", "text"), 2048
    )
    assert num_sequences <= math.ceil(sum(row.length for row in pieces) / 2048) + 1


def test_packing_round_trips_edge_cases_and_skewed_lengths(spark):
    records = [*RECORDS, *((1000 + i, "all the same") for i in range(500))]
    packed_df = pack_documents(documents(spark, records), capacity=128, with_ids=True)
    pieces = packed_df.collect()
    ids_by_sequence = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert assert_packed(pieces, records, 128) == len(ids_by_sequence)
    for row in pieces:
        assert (
            zlib.crc32(
                np.array(
                    ids_by_sequence[row.sequence_id][row.offset :][: row.length], "<u4"
                )
            )
            == row.ids_crc32
        )


@given(length_counts)
@settings(deadline=None, database=None)
def test_patterns_use_every_piece_exactly_once(counts):
    used_counts = Counter()
    for pattern, copies in plan_patterns(counts, 40):
        assert copies > 0 and sum(length * count for length, count in pattern) <= 40
        for length, count in pattern:
            used_counts[length] += count * copies
    assert used_counts == counts


@given(length_counts, st.integers(1, 40))
@settings(deadline=None, database=None)
def test_sum_index_finds_smallest_available_complement(counts, gap):
    index = SumIndex(counts, 40)
    remaining = Counter({length: count // 3 for length, count in counts.items()})
    for length, count in counts.items():
        index.add(length, remaining[length] - count)
    sizes = [
        size
        for size in (1, 2, 3)
        if gap in map(sum, combinations(remaining.elements(), size))
    ]
    actual = index.complement(gap)
    assert (
        (
            sum(actual) == gap
            and len(actual) == sizes[0]
            and Counter(actual) <= remaining
        )
        if sizes
        else actual is None
    )


@given(length_counts)
@settings(deadline=None, database=None)
def test_batched_best_fit_matches_per_piece_best_fit(counts):
    gaps = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        gaps.append(40 * all(gap < length for gap in gaps))
        gaps[gaps.index(min(gap for gap in gaps if gap >= length))] -= length
    total = sum(length * count for length, count in counts.items())
    assert sum(
        copies for _, copies in plan_best_fit_patterns(counts, 40)
    ) * 40 == total + sum(gaps)


def test_complement_packing_beats_best_fit_and_plan_size_is_independent_of_corpus_size():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    patterns = plan_patterns(counts, 100)
    assert len(patterns) == 2 and sum(copies for _, copies in patterns) == 9 * 10**9
    assert (
        sum(copies for _, copies in plan_best_fit_patterns(counts, 100)) == 11 * 10**9
    )


def count_sequences(patterns):
    return sum(copies for _, copies in patterns)


@given(length_counts)
@settings(deadline=None, database=None)
def test_plan_never_uses_more_sequences_than_best_fit(counts):
    assert count_sequences(plan_patterns(counts, 40)) <= count_sequences(
        plan_best_fit_patterns(counts, 40)
    )


@pytest.mark.parametrize(
    "shape, parameters",
    [
        ("uniform", (1, 2049, 1000)),
        ("normal", (1000, 400, 2000)),
        ("normal", (700, 120, 200_000)),
    ],
)
def test_plan_is_no_worse_than_best_fit_with_few_short_texts(shape, parameters):
    counts = Counter(
        getattr(np.random.default_rng(1), shape)(*parameters)
        .clip(1, 2048)
        .astype(int)
        .tolist()
    )
    assert count_sequences(plan_patterns(counts, 2048)) <= count_sequences(
        plan_best_fit_patterns(counts, 2048)
    )


def test_empty_input_returns_no_rows(spark):
    histogram = compute_length_histogram(documents(spark, []))
    assert (
        compute_truncation_totals(histogram, [8]).isEmpty()
        and compute_length_quantiles(histogram, [0.5]).isEmpty()
    )
    assert assemble_sequences(
        pack_documents(documents(spark, []), with_ids=True)
    ).isEmpty()
    assert (
        compute_length_histogram(documents(spark, [])).isEmpty()
        and pack_documents(documents(spark, [])).isEmpty()
    )
