"""An in-memory suffix array over the sequences in a single task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rimecast.llm.arrays import is_run_start, stable_sort


class Matches(NamedTuple):
    """Patterns whose first ``length`` symbols match, each with its half-open range in the suffix array."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A generalised suffix array over sequences of non-negative symbols, built by prefix doubling.

    Suffixes never cross sequence boundaries. ``order`` lists their start positions in sorted order, and ``ranks`` maps
    each position to a rank shared by equal suffixes. If ``depth`` is set, suffixes with a common prefix of that length
    may be treated as equal.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, depth: int | None = None
    ):
        size, lengths = len(symbols), np.diff(offsets)
        self._symbols = symbols
        self._remaining = (np.repeat(offsets[1:], lengths) - np.arange(size)).astype(
            np.int32
        )
        self.ranks = symbols.astype(np.int32) + 1
        depth = min(depth or size, int(lengths.max(initial=0)))
        prefix_length = self._refine(1)
        while prefix_length < depth and self.ranks.max() < size:
            prefix_length = self._refine(prefix_length)

    def _refine(self, prefix_length: int) -> int:
        """Re-rank suffixes by the largest multiple of ``prefix_length`` that fits a sort key and return that length."""
        rank_bits = int(self.ranks.max(initial=1)).bit_length()
        ranks_per_key = max(2, (63 - len(self.ranks).bit_length()) // rank_bits)
        keys = self.ranks.astype(np.int64)
        for offset in range(
            prefix_length, ranks_per_key * prefix_length, prefix_length
        ):
            keys <<= rank_bits
            keys[:-offset] |= self.ranks[offset:] * (self._remaining[:-offset] > offset)
        keys, self.order = stable_sort(keys)
        self.ranks[self.order] = np.cumsum(is_run_start(keys), dtype=np.int32)
        return ranks_per_key * prefix_length

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[Matches]:
        """Binary-search all patterns ``symbols[start:start + length]`` at once, yielding matches per prefix length."""
        patterns = np.flatnonzero(lengths)
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.order))
        length = 0
        while len(patterns):
            targets = symbols[starts[patterns] + length].astype(np.int64)
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            length += 1
            found = low < high
            yield Matches(length, patterns[found], low[found], high[found])
            found &= lengths[patterns] > length
            patterns = patterns[found]
            low = low[found]
            high = high[found]

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            positions = self.order[mid]
            is_less = (
                self._symbols.take(positions + depth, mode="clip") < targets[active]
            )
            is_less |= self._remaining[positions] <= depth
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low
