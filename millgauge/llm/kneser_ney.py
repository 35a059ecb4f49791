"""Character n-grams and an interpolated Kneser-Ney model (Chen and Goodman, 1998) backed by sorted hash arrays."""

import sys
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millgauge.llm.batches import sizes_to_offsets
from millgauge.llm.words import GOLDEN_RATIO_64, mix64

_SPACE = ord(" ")
_CHUNK_LENGTH = 64


class CharacterNgrams:
    """Dictionary-encoded n-grams ending at each character in a batch of texts.

    Letters are lowercased and each run of other characters is collapsed to one space, so digits and symbols do not
    affect language identification. ``distinct`` has one row of code points per distinct n-gram, and the n-grams of
    text ``t`` are ``distinct[codes[offsets[t]:offsets[t + 1]]]``. A text with no letters has no n-grams.
    """

    def __init__(self, texts: pa.Array, order: int):
        decoded = (
            raw.decode(errors="replace")
            for raw in texts.cast(pa.large_binary()).to_pylist()
        )
        padded = [
            " " * order + (text if any(map(str.isalpha, text)) else "") + " "
            for text in decoded
        ]
        symbols = _fold_case(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        starts = sizes_to_offsets([len(text) for text in padded])
        is_target = symbols != _SPACE
        is_target[1:] |= is_target[:-1].copy()
        keep_mask = is_target.copy()
        keep_mask[starts[:-1, None] + np.arange(order)] = True
        self.offsets = sizes_to_offsets(
            [
                np.count_nonzero(is_target[start:end])
                for start, end in zip(starts, starts[1:])
            ]
        )

        windows = np.lib.stride_tricks.sliding_window_view(symbols[keep_mask], order)
        positions = np.flatnonzero(is_target[keep_mask][order - 1 :])
        encoded = pa.array(_hash_rows(windows)[positions]).dictionary_encode()
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        distinct_idx = np.zeros(len(encoded.dictionary), np.int64)
        distinct_idx[self.codes] = positions
        self.distinct = windows[distinct_idx]

    def totals(self, costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total under each array in ``costs``, and its total using the minimum cost per chunk.

        Each array in ``costs`` has one value per distinct n-gram.
        """
        n_chunks = -(-np.diff(self.offsets) // _CHUNK_LENGTH)
        text_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
        starts = self.offsets[text_idx] + _CHUNK_LENGTH * (
            np.arange(len(text_idx)) - sizes_to_offsets(n_chunks)[text_idx]
        )
        chunk_costs = np.stack(
            [np.add.reduceat(values[self.codes], starts) for values in costs]
        )
        sums = [
            np.bincount(text_idx, weights, len(n_chunks))
            for weights in [*chunk_costs, chunk_costs.min(axis=0)]
        ]
        return np.stack(sums[:-1]), sums[-1]


def _fold_case(code_points: np.ndarray) -> np.ndarray:
    lookup = np.full(max(256, code_points.max() + 1), _SPACE, np.uint32)
    for code_point in [*range(256), *np.unique(code_points[code_points > 255])]:
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup.take(code_points)


def _hash_rows(grams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(grams), np.uint64)
    for symbols, factor in zip(
        grams.T,
        mix64(np.arange(1, grams.shape[1] + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1,
    ):
        hashes += symbols * factor
    return hashes


class SortedHashIndex(NamedTuple):
    """A mapping from n-grams to numeric values, looked up by binary search on sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, grams: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each row of ``grams``, or ``default`` where it is missing."""
        if not len(self.hashes):
            return np.full(len(grams), default)
        query_hashes = _hash_rows(grams)
        indices = np.minimum(
            np.searchsorted(self.hashes, query_hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], default
        )


class NgramLevel(NamedTuple):
    """The distinct n-grams of one length, each with its count and the total count of its context."""

    grams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    discount: float


class KneserNey:
    """A model of one language, built from one ``NgramLevel`` per n-gram length, starting at 1.

    A level may omit pruned n-grams that its totals still include. Their probability mass goes to the lower orders.
    """

    def __init__(self, levels: Sequence[NgramLevel]):
        self._levels = [self._discounted(level) for level in levels]

    @staticmethod
    def _discounted(level: NgramLevel) -> tuple[SortedHashIndex, SortedHashIndex]:
        """Return the discounted probability of each n-gram and the backoff weight of each context."""
        grams, counts, totals, discount = level
        hashes, sort_idx = np.unique(_hash_rows(grams), return_index=True)
        discounted_probs = (counts - discount) / totals
        contexts, first_idx, context_ids = np.unique(
            _hash_rows(grams[:, :-1]), return_index=True, return_inverse=True
        )
        backoff_mass = (
            totals[first_idx]
            - np.bincount(context_ids, counts)
            + discount * np.bincount(context_ids)
        )
        return SortedHashIndex(hashes, discounted_probs[sort_idx]), SortedHashIndex(
            contexts, backoff_mass / totals[first_idx]
        )

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context. Shorter n-grams use lower orders."""
        probs = np.full(len(grams), 1 / (sys.maxunicode + 1))
        for size, (discounted_probs, backoff_weights) in enumerate(
            self._levels[: grams.shape[1]], 1
        ):
            probs = (
                discounted_probs.get(grams[:, -size:], 0)
                + backoff_weights.get(grams[:, -size:-1], 1) * probs
            )
        return probs
