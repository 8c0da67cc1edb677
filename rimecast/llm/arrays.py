"""Executor-side NumPy helpers. Sequences are concatenated in one flat array, with n + 1 *offsets* as boundaries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_BATCH_SIZE = 1 << 16


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert n sequence lengths to n + 1 offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def position_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    offsets = run_offsets(values)
    return np.arange(len(values)) - np.repeat(offsets[:-1], np.diff(offsets))


def stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative keys, returning the sorted keys and their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting plain integers is several times faster than an argsort, so pack the index into the low bits.
    packed = keys.astype(np.int64, copy=False) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    packed >>= index_bits
    return packed, order


def merge_spans(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans per text, returning text IDs, starts and ends in sorted order."""
    starts = np.sort((text_ids << 32) + starts)
    ends = np.sort((text_ids << 32) + ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    text_ids, starts = np.divmod(starts[is_start], 1 << 32)
    return text_ids, starts, ends[np.roll(is_start, -1)] - (text_ids << 32)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of ``text``. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slices_by_weight(byte_lengths(batch["text"]), max_bytes):
            yield batch[row_slice]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream (key, batches) groups from rows sorted by an integer column, without materializing a whole group."""
    chunks = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(batch[key_col].to_numpy()))
    )
    return groupby(chunks, lambda chunk: chunk[key_col][0].as_py())


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a buffer and offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 hash of each slice."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _HASH_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
        slices = [
            data[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, slices, repeat(seed)), np.uint64, len(slices)
        )
    return hashes


# The odd integer nearest to 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so that every output bit depends on all input bits."""
    values = values ^ (values >> 32)
    for shift in (29, 32):
        values *= GOLDEN_RATIO_64
        values ^= values >> shift
    return values
