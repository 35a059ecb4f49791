"""A vectorised pivotal prefix filter for edit distance 1 (Deng, Li and Feng, 2014).

A word's *prefix* is its three rarest bigrams, and its *pivots* are two non-overlapping prefix bigrams, so a single edit
leaves at least one pivot intact. Given two words one edit apart, take the one whose prefix ends earlier in rarest-first
order: its intact pivot occurs in the other's prefix, at the same position or shifted by one after an insertion.

Each index entry represents one prefix gram of a word. Its ``bucket`` hashes the gram, its position in the shorter word
of a pair, and that word's length; ``longer`` is 1 if the entry represents the longer word. Words in the same bucket can
differ only in the ``span`` characters starting at ``head``, which initially cover the whole word.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from millgauge.llm.batches import decode_code_points, sizes_to_offsets, runs
from millgauge.llm.words import GOLDEN_RATIO_64, mix64

# Bigrams are counted by hash slot, so the frequency table has a fixed size regardless of the alphabet.
GRAM_SLOTS = 2**16
PREFIX, PIVOTS = 3, 2
MIN_WORD_LENGTH = PREFIX + 1

# ``word`` is an index into a ``WordArray``, and ``last`` is the sort key of its last prefix gram in rarest-first order.
ENTRY_DTYPE = np.dtype(
    [
        ("bucket", "i8"),
        ("last", "i8"),
        ("word", "i4"),
        ("head", "i4"),
        ("span", "i4"),
        ("longer", "i1"),
        ("pivot", "?"),
    ]
)

_LARGE_BUCKET_SIZE = 8
_CHARS_PER_BATCH = 2**21
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class WordArray:
    """A batch of words stored as one flat array of code points."""

    def __init__(self, words: pa.Array):
        self.letters, offsets = decode_code_points(words)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)

    def gram_slots(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the hash slot of the bigram at each position."""
        offsets = self.starts[words] + positions
        return (
            mix64(
                self.letters[offsets].astype(np.uint64) << 32
                | self.letters[offsets + 1]
            )
            % GRAM_SLOTS
        ).view(np.int64)

    def stretch_hashes(
        self, words: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a position-independent polynomial hash of each substring given by ``positions`` and ``lengths``."""
        (prefix_sums, inverse_powers), offsets = (
            self._polynomial,
            self.starts[words] + positions,
        )
        return (prefix_sums[offsets + lengths] - prefix_sums[offsets]) * inverse_powers[
            offsets
        ]

    def one_edit_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of words differs by exactly one insertion, deletion or substitution."""
        min_lengths = np.minimum(self.lengths[left], self.lengths[right])
        pair_ids, positions = runs(min_lengths)
        ends = self.starts + self.lengths - 1

        def count_matching_chars(origins: np.ndarray, steps: np.ndarray) -> np.ndarray:
            is_equal = (
                self.letters[origins[left][pair_ids] + steps]
                == self.letters[origins[right][pair_ids] + steps]
            )
            return np.minimum.reduceat(
                np.where(is_equal, min_lengths[pair_ids], positions),
                sizes_to_offsets(min_lengths)[:-1],
            )

        length_diff = np.abs(self.lengths[left] - self.lengths[right])
        num_matching = count_matching_chars(
            self.starts, positions
        ) + count_matching_chars(ends, -positions)
        return np.where(
            length_diff == 0,
            num_matching == min_lengths - 1,
            (length_diff == 1) & (num_matching >= min_lengths),
        )

    @cached_property
    def letter_sets(self) -> np.ndarray:
        """A bitmask of the characters in each word. One edit flips at most two bits."""
        return np.bitwise_or.reduceat(
            np.uint64(1) << (self.letters % 61).astype(np.uint64), self.starts
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverses = (
            np.cumprod(np.full(len(self.letters) + 1, base))
            for base in (GOLDEN_RATIO_64, _GOLDEN_RATIO_INVERSE)
        )
        return np.cumsum(np.pad(self.letters * powers[:-1], (1, 0))), inverses


def select_min_cost_disjoint_bigrams(
    positions: np.ndarray, costs: np.ndarray, count: int = PIVOTS
) -> np.ndarray:
    """Return a mask of the ``count`` non-overlapping bigrams with the lowest total cost in each row.

    ``positions`` must be ascending within each row. Uses dynamic programming: the cheapest selection ending at a gram
    extends the cheapest selection with one fewer gram that ends before it.
    """
    may_precede = positions[:, None, :] + 2 <= positions[:, :, None]
    total_costs = costs.astype(float)
    predecessors = []
    for _ in range(count - 1):
        candidate_costs = np.where(may_precede, total_costs[:, None, :], np.inf)
        predecessors.append(candidate_costs.argmin(axis=2))
        total_costs = costs + candidate_costs.min(axis=2)
    is_selected = np.zeros(positions.shape, bool)
    rows = np.arange(len(positions))
    gram = total_costs.argmin(axis=1)
    is_selected[rows, gram] = True
    for predecessor in reversed(predecessors):
        gram = predecessor[rows, gram]
        is_selected[rows, gram] = True
    return is_selected


def build_index_entries(words: WordArray, frequencies: np.ndarray) -> np.ndarray:
    """Build the index entries for ``words``, given the ``frequencies`` of all bigram slots."""
    ranks = np.argsort(np.argsort(frequencies, kind="stable"))
    word_ids, positions = runs(words.lengths - 1)
    slots = words.gram_slots(word_ids, positions)
    rarest_first = np.argsort(word_ids * GRAM_SLOTS + ranks[slots], kind="stable")
    prefixes = np.sort(
        rarest_first[
            sizes_to_offsets(words.lengths - 1)[:-1, None] + np.arange(PREFIX)
        ],
        axis=1,
    )
    is_pivot = np.zeros(len(slots), bool)
    sort_keys = ranks[slots] << 32 | positions
    is_pivot[prefixes] = select_min_cost_disjoint_bigrams(
        positions[prefixes], frequencies[slots[prefixes]]
    )
    prefix_ends = sort_keys[prefixes].max(axis=1)
    # An insertion shifts a pivot by one position, which can push it just past the end of a prefix that repeats its gram.
    grams = np.flatnonzero(sort_keys <= prefix_ends[word_ids] + 1)

    def make_entries(longer: int, shift: int) -> np.ndarray:
        entries = np.zeros(len(grams), ENTRY_DTYPE)
        word_id = word_ids[grams]
        position = positions[grams] - shift
        span = words.lengths[word_id] - longer
        entries["bucket"] = _refine_buckets(
            _refine_buckets(slots[grams], position), span
        )
        entries["word"], entries["span"], entries["longer"] = word_id, span, longer
        entries["last"], entries["pivot"] = prefix_ends[word_id], is_pivot[grams]
        return entries[(position >= 0) & (position + 2 <= span)]

    return np.concatenate([make_entries(0, 0), make_entries(1, 0), make_entries(1, 1)])


def split_buckets(words: WordArray, entries: np.ndarray) -> list[np.ndarray]:
    """Return two copies of the entries, rebucketed by the first and by the second half of their span.

    Words that are one edit apart match in at least one of the two halves.
    """
    word_ids = entries["word"]
    heads = entries["head"]
    first_lengths = entries["span"] // 2
    second_lengths = entries["span"] - first_lengths
    by_first_half = entries.copy()
    by_second_half = entries.copy()
    by_first_half["bucket"] = _refine_buckets(
        entries["bucket"], words.stretch_hashes(word_ids, heads, first_lengths)
    )
    by_first_half["head"], by_first_half["span"] = heads + first_lengths, second_lengths
    second_hashes = words.stretch_hashes(
        word_ids, heads + first_lengths + entries["longer"], second_lengths
    )
    by_second_half["bucket"], by_second_half["span"] = (
        _refine_buckets(~entries["bucket"], second_hashes),
        first_lengths,
    )
    return [by_first_half, by_second_half]


def find_near_pairs(words: WordArray, entries: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of word index pairs that share a bucket and are one edit apart.

    The output may contain duplicate pairs. Large buckets are split recursively before their words are compared.
    """
    order = np.argsort(entries["bucket"])
    buckets = entries["bucket"][order]
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    sizes = np.diff(starts, append=len(entries))
    starts = np.repeat(starts, sizes)
    sizes = np.repeat(sizes, sizes)
    needs_split = (sizes > _LARGE_BUCKET_SIZE) & (entries["span"][order] > 1)
    word_ids, prefix_ends, longer = (
        entries[name][order] for name in ("word", "last", "longer")
    )
    pivots = np.flatnonzero(entries["pivot"][order] & ~needs_split & (sizes > 1))
    batch_ids = (
        np.cumsum(sizes[pivots] * words.lengths[word_ids[pivots]]) // _CHARS_PER_BATCH
    )
    for begin, end in pairwise(
        [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(pivots)]
    ):
        probe_indices, bucket_offsets = runs(sizes[pivots[begin:end]])
        pivot = pivots[begin:end][probe_indices]
        other = starts[pivot] + bucket_offsets
        is_candidate = (
            (prefix_ends[pivot] <= prefix_ends[other])
            & (longer[pivot] + longer[other] < 2)
            & (word_ids[pivot] != word_ids[other])
        )
        pairs = np.stack([word_ids[pivot[is_candidate]], word_ids[other[is_candidate]]])
        pairs = pairs[
            :, np.bitwise_count(np.bitwise_xor(*words.letter_sets[pairs])) <= 2
        ]
        yield pairs[:, words.one_edit_apart(*pairs)].T
    if needs_split.any():
        for split_entries in split_buckets(words, entries[order[needs_split]]):
            yield from find_near_pairs(words, split_entries)


def _refine_buckets(buckets: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
    return mix64(
        buckets.astype(np.uint64) * GOLDEN_RATIO_64 + subkeys.astype(np.uint64)
    ).view(np.int64)
