import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millgauge.llm import pivotal_grams
from millgauge.llm.pivotal_grams import (
    GRAM_SLOTS,
    WordArray,
    select_min_cost_disjoint_bigrams,
    build_index_entries,
    find_near_pairs,
)
from millgauge.llm.spelling_variants import (
    group_spelling_variants,
    extract_word_occurrences,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_records,
    read_records,
    collect_sorted_tuples,
)


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return (
        a != b
        and len(b) - len(a) < 2
        and a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]
    )


def reference_variant_groups(occurrences, min_length=7):
    """Compute the expected rows by comparing all pairs of words."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if word and n >= 2 and len(word) >= min_length
    }
    neighbours = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if (a[0] == b[0] or a[-1] == b[-1]) and one_edit_apart(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    top_neighbours = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
        if candidates
    }
    parents = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if counts[neighbour] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sort_records(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def compute_variant_groups(spark, occurrences, **options):
    df = documents(spark, [(word,) for word in occurrences], "`the.word` string")
    return collect_sorted_tuples(group_spelling_variants(df, "the.word", **options))


def find_variant_pairs(words, frequencies):
    word_array = WordArray(pa.array(words))
    pairs = np.concatenate(
        list(find_near_pairs(word_array, build_index_entries(word_array, frequencies)))
    )
    return {tuple(sorted(pair)) for pair in pairs.tolist()}


def test_handles_chains_ties_thresholds_and_long_words(spark):
    chained_words = {
        "abcdefg": 20_000,
        "abcdefgh": 2_000,
        "abcdefghi": 200,
        "abcdefghij": 20,
        "abcdefghijk": 2,
    }
    tied_words = {"mountaén": 50, "mountazn": 50, "mountan": 5, "mountaxn": 6}
    excluded_words = {"abcdef": 99, "abcdefx": 1, "": 3, None: 3}
    long_words = {
        "z" * 20_000: 20,
        "z" * 20_001: 2,
        "z" * 9_000 + "y" + "z" * 10_999: 2,
        "😀" * 7: 30,
        "😀" * 6 + "한": 3,
    }
    occurrences = list(
        Counter(chained_words | tied_words | excluded_words | long_words).elements()
    )
    actual = compute_variant_groups(spark, occurrences)
    assert actual == reference_variant_groups(occurrences)
    assert ("abcdefghijk", "abcdefghij", "abcdefg", 2, 1, 20) in actual
    assert {
        ("mountan", "mountazn", "mountazn", 5, 3, 50),
        ("mountaxn", None, "mountaxn", 6, 3, None),
    } < set(actual)


def test_templated_words_match_brute_force_with_and_without_bucket_splitting(
    spark, any_blocks
):
    rng = random.Random(3)
    words = [
        "xyzw" + "".join(rng.choices("abc", k=rng.randint(6, 8))) + "qq"
        for _ in range(1500)
    ]
    occurrences = [word for word in words for _ in range(rng.choice([2, 2, 3, 30]))]
    assert compute_variant_groups(spark, occurrences) == reference_variant_groups(
        occurrences
    )


def test_document_word_groups_match_brute_force(spark, tiny_dir):
    records = (
        read_records(tiny_dir, "documents", "doc_id", "text")
        + EDGE_CASE_ROWS
        + [(1, "ÉCOLIERS×écoliers-ÉCOLIERS")]
    )
    tokens = [
        (doc_id, token)
        for doc_id, text in records
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]
    expected = [(doc_id, token.encode().lower().decode()) for doc_id, token in tokens]
    occurrences_df = extract_word_occurrences(documents(spark, records))
    assert collect_sorted_tuples(occurrences_df) == sort_records(expected)
    assert collect_sorted_tuples(
        group_spelling_variants(occurrences_df)
    ) == reference_variant_groups(word for _, word in expected)


@pytest.mark.parametrize("occurrences", [[], ["solitary"] * 2])
def test_handles_input_without_variant_pairs(spark, occurrences):
    assert compute_variant_groups(spark, occurrences) == reference_variant_groups(
        occurrences
    )


@pytest.mark.parametrize("options", [{"min_length": 3}, {"dominance": 1}])
def test_rejects_invalid_parameters(spark, options):
    with pytest.raises(ValueError):
        compute_variant_groups(spark, [], **options)


@settings(max_examples=150, deadline=None)
@given(
    st.sets(st.text("abé", min_size=4, max_size=7), min_size=1, max_size=150),
    st.integers(0, 99),
)
def test_filter_has_no_false_negatives_for_any_gram_frequency_order(words, seed):
    words = sorted(
        words
        | {
            word[:position] + "a" + word[position:]
            for word in words
            for position in (0, seed % len(word))
        }
    )
    expected = {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(words), 2)
        if one_edit_apart(a, b)
    }
    assert (
        find_variant_pairs(
            words, np.random.default_rng(seed).integers(0, 3, GRAM_SLOTS)
        )
        == expected
    )


@pytest.mark.parametrize("count", [2, 3])
def test_pivots_are_min_cost_disjoint_bigrams(count):
    rng = np.random.default_rng(count)
    positions = np.cumsum(rng.integers(1, 3, (200, 6)), axis=1)
    costs = rng.integers(1, 50, (200, 6))
    for row_positions, row_costs, selected_mask in zip(
        positions, costs, select_min_cost_disjoint_bigrams(positions, costs, count)
    ):
        disjoint_subsets = [
            list(subset)
            for subset in combinations(range(6), count)
            if (np.diff(row_positions[list(subset)]) >= 2).all()
        ]
        assert np.flatnonzero(selected_mask).tolist() in disjoint_subsets
        assert row_costs[selected_mask].sum() == min(
            row_costs[subset].sum() for subset in disjoint_subsets
        )


def test_words_with_shared_pivots_avoid_all_pairs_comparison(monkeypatch):
    comparison_counts = []
    original_one_edit_apart = WordArray.one_edit_apart

    def one_edit_apart_spy(self, left, right):
        comparison_counts.append(len(left))
        return original_one_edit_apart(self, left, right)

    monkeypatch.setattr(pivotal_grams.WordArray, "one_edit_apart", one_edit_apart_spy)
    rng = random.Random(1)
    words = sorted({"wxyz" + "".join(rng.choices("abcd", k=12)) for _ in range(20_000)})
    frequencies = np.ones(GRAM_SLOTS, int)
    frequencies[
        WordArray(pa.array(["wxyz"])).gram_slots(np.zeros(3, int), np.arange(3))
    ] = 0
    assert find_variant_pairs(words, frequencies) and sum(comparison_counts) < 50 * len(
        words
    )
