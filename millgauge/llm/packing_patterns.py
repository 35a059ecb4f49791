"""Plan sequence packing using only the histogram of piece lengths.

The running time and plan size depend on the sequence length, not on the number of pieces: each pattern is repeated as
often as the remaining counts allow, after which at least one of its lengths has too few pieces for another copy.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMBINATION_SIZE = 3


class PackingPattern(NamedTuple):
    """A sequence layout repeated ``copies`` times. ``contents`` holds its (piece length, piece count) pairs."""

    contents: tuple[tuple[int, int], ...]
    copies: int


class SumIndex:
    """A subset-sum index over combinations of up to three available pieces.

    ``stock[n]`` is the number of available pieces of length ``n``. ``ways[k, s]`` counts the combinations of ``k``
    lengths with sum ``s`` that can be formed from those pieces.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.stock = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((_MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of the given length; a negative ``count`` removes pieces."""
        old_usable = min(self.stock[length], _MAX_COMBINATION_SIZE)
        self.stock[length] += count
        new_usable = min(self.stock[length], _MAX_COMBINATION_SIZE)
        if old_usable != new_usable:
            for size in range(1, _MAX_COMBINATION_SIZE + 1):
                self.ways[size] -= self._ways_using(length, old_usable, size)
            for size in range(_MAX_COMBINATION_SIZE, 0, -1):
                self.ways[size] += self._ways_using(length, new_usable, size)

    def _ways_using(self, length: int, available: int, size: int) -> np.ndarray:
        ways = np.zeros_like(self.stock)
        for repeats in range(1, min(available, size) + 1):
            ways[repeats * length :] += self.ways[size - repeats, : -repeats * length]
        return ways

    def longest(self) -> int:
        """Return the longest available length, or 0 if no pieces remain."""
        return int(np.flatnonzero(self.stock).max(initial=0))

    def largest_sum(self, gap: int) -> int:
        """Return the largest total length of up to three available pieces that does not exceed ``gap``."""
        return int(np.flatnonzero(self.ways[:, : gap + 1].any(axis=0))[-1])

    def complement(self, gap: int) -> list[int] | None:
        """Return the fewest available lengths that sum to ``gap``, or None if up to three pieces cannot."""
        sizes = np.flatnonzero(self.ways[:, gap])
        return self._combination(gap, int(sizes[0]), []) if len(sizes) else None

    def _combination(
        self, gap: int, size: int, selected: list[int]
    ) -> list[int] | None:
        """Find ``size`` lengths that sum to ``gap``, preferring similar ones to save short pieces for small gaps."""
        if size == 0:
            return selected
        lengths = np.arange(gap // size, max(selected, default=1) - 1, -1)
        for length in map(
            int,
            lengths[
                (self.stock[lengths] > 0) & (self.ways[size - 1, gap - lengths] > 0)
            ],
        ):
            if self.stock[length] > selected.count(length):
                if combination := self._combination(
                    gap - length, size - 1, [*selected, length]
                ):
                    return combination
        return None


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly ``counts`` pieces of each length: exact fits first, then best fit for the rest.

    When short pieces are scarce, this can pack them together and leave long pieces unpaired. So unless the plan reaches
    the lower bound on the number of sequences, it is compared with a nearest-fit plan and a pure best-fit plan. The
    plan with the fewest sequences is returned, with ties going to the earliest.
    """
    exact_patterns, residual = plan_exact_patterns(counts, capacity)
    plans = [exact_patterns + plan_best_fit_patterns(residual, capacity)]
    if (_count_sequences(plans[0]) - 1) * capacity >= sum(
        length * count for length, count in counts.items()
    ):
        plans += [
            plan_exact_patterns(counts, capacity, or_nearest=True)[0],
            plan_best_fit_patterns(counts, capacity),
        ]
    return min(plans, key=_count_sequences)


def _count_sequences(patterns: list[PackingPattern]) -> int:
    return sum(copies for _, copies in patterns)


def plan_exact_patterns(
    counts: Mapping[int, int], capacity: int, or_nearest: bool = False
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return padding-free patterns, longest pieces first, and the counts of the pieces with no exact fit.

    With ``or_nearest``, those pieces use the combination that minimises padding instead, so none are left over.
    """
    index = SumIndex(counts, capacity)
    patterns = []
    residual = {}
    while max_length := index.longest():
        if contents := _find_exact_fit(index, capacity, or_nearest):
            copies = int(
                min(
                    index.stock[length] // repeats
                    for length, repeats in contents.items()
                )
            )
            patterns.append(PackingPattern(tuple(contents.items()), copies))
            for length, repeats in contents.items():
                index.add(length, -repeats * copies)
        else:
            residual[max_length] = int(index.stock[max_length])
            index.add(max_length, -residual[max_length])
    return patterns, residual


def _find_exact_fit(index: SumIndex, capacity: int, or_nearest: bool) -> Counter | None:
    """Greedily add the longest pieces until three more could cover the gap, then look up a combination to fill it."""
    greedy_counts, gap = Counter(), capacity
    while (length := index.longest()) and (
        not greedy_counts or gap > _MAX_COMBINATION_SIZE * length
    ):
        repeats = int(
            np.clip(
                (gap - 1) // length - _MAX_COMBINATION_SIZE + 1, 1, index.stock[length]
            )
        )
        index.add(length, -repeats)
        greedy_counts[length] += repeats
        gap -= repeats * length
    fill_lengths = index.complement(index.largest_sum(gap) if or_nearest else gap)
    for length, repeats in greedy_counts.items():
        index.add(length, repeats)
    return None if fill_lengths is None else greedy_counts + Counter(fill_lengths)


def plan_best_fit_patterns(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit-decreasing bin packing, processing identical sequences as one group."""
    bin_groups = [(capacity, PackingPattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, (contents, copies) = bin_groups.pop(bisect_left(bin_groups, (length,)))
            repeats = min(gap // length, remaining)
            used_copies = min(copies, remaining // repeats)
            insort(
                bin_groups,
                (
                    gap - repeats * length,
                    PackingPattern((*contents, (length, repeats)), used_copies),
                ),
            )
            if used_copies < copies:
                insort(
                    bin_groups, (gap, PackingPattern(contents, copies - used_copies))
                )
            remaining -= repeats * used_copies
    return [pattern for _, pattern in bin_groups if pattern.contents]
