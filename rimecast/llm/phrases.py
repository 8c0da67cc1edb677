"""Prefix-free parsing and suffix sorting based on it (Boucher et al., 2019).

A *trigger* is a content-defined window of bytes, and a *phrase* spans from one trigger to the end of the next. Phrase
suffixes that contain the whole closing trigger are prefix-free: none is a proper prefix of another. Two suffixes of the
text can therefore be compared by their phrase suffixes, with ties broken by the remaining suffixes of the parse.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from rimecast.llm.arrays import (
    GOLDEN_RATIO_64,
    as_bytes,
    binary_array,
    byte_lengths,
    sliding_uint64,
    expand_ranges,
    lengths_to_offsets,
    is_run_start,
    owners,
    run_offsets,
    stable_sort,
)
from rimecast.llm.suffixes import SuffixArray

_CHUNK_SIZE = 1 << 17


class SortedSuffixes(NamedTuple):
    """Sorted suffixes: the context and offset of each, and whether its leading substring matches the previous one's."""

    context: np.ndarray
    offset: np.ndarray
    repeats_previous: np.ndarray


class Parser:
    """A prefix-free parser with triggers dense enough to find all repeated substrings of ``length`` bytes.

    A window is a trigger if its minimum rolling hash is at the first or last position (a closed syncmer). Unlike the
    usual modulo test, this bounds the gaps: every substring of that length contains a whole trigger (Edgar, 2021).
    """

    def __init__(self, length: int):
        self.length = length
        self._hashed_bytes = min(8, (length + 1) // 2)
        self._hashes_per_window = (length - self._hashed_bytes + 3) // 2
        self.window = self._hashes_per_window + self._hashed_bytes - 1

    def triggers(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and position of every trigger that does not cross a text boundary."""
        chunk_starts = range(0, len(data) + 1, _CHUNK_SIZE)
        positions = np.concatenate(
            [
                start + self._scan(data[start : start + _CHUNK_SIZE + self.window - 1])
                for start in chunk_starts
            ]
        )
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + self.window <= offsets[text_idx + 1]
        return text_idx[in_bounds], positions[in_bounds]

    def _scan(self, data: bytes) -> np.ndarray:
        n_windows = max(0, len(data) - self.window + 1)
        hashes = (
            ((sliding_uint64(data) << (64 - 8 * self._hashed_bytes)) * GOLDEN_RATIO_64)
            >> 32
        ).astype(np.uint32)
        min_hashes, width = hashes, 1
        while step := min(width, self._hashes_per_window - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        min_hashes = min_hashes[:n_windows]
        first = hashes[:n_windows]
        last = hashes[width - 1 :][:n_windows]
        return np.flatnonzero((min_hashes == first) | (min_hashes == last))

    def contexts(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, trigger position, start and end of each *context*.

        A context covers the substrings that share the same first trigger. It is a phrase without its first byte,
        extended as far into the following parse as those substrings reach.
        """
        text_idx, trigger_pos = self.triggers(data, offsets)
        start = np.where(
            is_run_start(text_idx), offsets[text_idx], np.roll(trigger_pos, 1) + 1
        )
        end = np.minimum(trigger_pos + self.length, offsets[text_idx + 1])
        is_long_enough = end - start >= self.length
        return (
            text_idx[is_long_enough],
            trigger_pos[is_long_enough],
            start[is_long_enough],
            end[is_long_enough],
        )

    def corpus_order(self, contexts: list[bytes]) -> SortedSuffixes:
        """Sort the substrings of the given contexts by combining the suffix arrays of their dictionary and parse."""
        data = b"".join(contexts)
        offsets = lengths_to_offsets([len(context) for context in contexts])
        symbols = np.frombuffer(data + bytes(self.length), np.uint8)
        trigger_context_idx, trigger_pos = self.triggers(data, offsets)
        parse_offsets = run_offsets(trigger_context_idx)
        first_trigger_pos = trigger_pos[parse_offsets[:-1]]

        phrase_end = np.roll(trigger_pos, -1) + self.window
        phrase_end[parse_offsets[1:] - 1] = offsets[1:]
        parse = pc.rank(
            _extract_slices(symbols, trigger_pos, phrase_end), tiebreaker="dense"
        ).to_numpy()
        _, parse_order = stable_sort(
            SuffixArray(parse, parse_offsets).ranks[parse_offsets[:-1]]
        )
        lcp = _common_prefix_lengths(
            symbols,
            first_trigger_pos[parse_order],
            offsets[parse_order + 1],
            self.length,
        )

        # Substrings start only in the phrase before the first trigger, so other phrases need no suffix array entries.
        leading_phrases = _extract_slices(
            symbols, offsets[:-1], first_trigger_pos + self.window
        ).dictionary_encode()
        entry_offsets = lengths_to_offsets(byte_lengths(leading_phrases.dictionary))
        dictionary_suffixes = SuffixArray(
            np.frombuffer(b"".join(as_bytes(leading_phrases.dictionary)), np.uint8),
            entry_offsets,
        )

        n_substrings = (np.diff(offsets) - self.length + 1)[parse_order]
        parse_rank = owners(lengths_to_offsets(n_substrings))
        offset = expand_ranges(np.zeros_like(n_substrings), n_substrings)
        entry_starts = entry_offsets[leading_phrases.indices.to_numpy()[parse_order]]
        phrase_rank, order = stable_sort(
            dictionary_suffixes.ranks[entry_starts[parse_rank] + offset]
        )
        parse_rank = parse_rank[order]
        offset = offset[order]
        context_idx = parse_order[parse_rank]

        repeats_previous = ~is_run_start(phrase_rank)
        tie_idx = np.flatnonzero(repeats_previous)
        required_lcp = (
            self.length
            + offset[tie_idx]
            - (first_trigger_pos - offsets[:-1])[context_idx[tie_idx]]
        )
        repeats_previous[tie_idx] = (
            _range_minima(lcp, parse_rank[tie_idx - 1], parse_rank[tie_idx])
            >= required_lcp
        )
        return SortedSuffixes(context_idx, offset, repeats_previous)


def _extract_slices(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return binary_array(
        symbols[expand_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def _common_prefix_lengths(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each slice and the next, capped at ``max_length`` bytes."""
    windows = sliding_window_view(symbols, max_length)[starts]
    lengths = ends - starts
    mismatches = windows[1:] != windows[:-1]
    return np.min(
        [
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), max_length),
            lengths[1:],
            lengths[:-1],
        ],
        axis=0,
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range from two overlapping power-of-two ranges, as in a sparse table."""
    minima = np.empty(len(starts), values.dtype)
    pending = np.arange(len(starts))
    width = 1
    while len(pending):
        minima[pending] = np.minimum(
            values[starts[pending]], values[ends[pending] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
        pending = pending[ends[pending] - starts[pending] > width]
    return minima
