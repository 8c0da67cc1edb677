"""A log-frequency Bloom filter (Talbot and Osborne, 2007), made of shards that tasks build independently.

A count is quantised to a level on a logarithmic scale, and its key is inserted once for every level up to that one.
A lookup probes successive levels until the first miss. It never underestimates the level, and about 1% of lookups
overestimate it. The bits of one insertion share a 64-bit word, so a probe is a single memory access.
"""

from __future__ import annotations

import numpy as np

from rimecast.llm.arrays import GOLDEN_RATIO_64, mix64

_BITS_PER_INSERTION = 12
_NUM_HASHES = 5


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID of each hashed key. The mapping preserves sort order."""
    return (((keys >> 32) * np.uint64(n_shards)) >> 32).view(np.int64)


class Codebook:
    """Quantises counts into levels that grow by a factor of about ``base``. Counts below ``min_count`` get level 0."""

    def __init__(self, min_count: int, base: float):
        self._floors = np.unique(
            np.ceil(min_count * base ** np.arange(int(62 / np.log2(base)), dtype=float))
        )
        self._middles = np.append(0, (self._floors[:-1] + self._floors[1:] - 1) / 2)

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._floors, counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        return self._middles.take(levels, mode="clip")


def build_shard(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a shard's bit array as 64-bit words, sized for the total number of insertions."""
    words = np.zeros(1 + int(levels.sum()) * _BITS_PER_INSERTION // 64, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            words, *_word_indices_and_masks(keys, level, np.uint64(len(words)))
        )
    return words


def probe_levels(
    words: np.ndarray, offsets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up the level of each key in the shards delimited by ``offsets``."""
    shard_ids = get_shard_ids(keys, len(offsets) - 1)
    sizes = np.diff(offsets).view(np.uint64)
    levels = np.zeros(len(keys), np.uint8)
    active_idx = np.arange(len(keys))
    for level in range(1, np.iinfo(levels.dtype).max):
        word_idx, masks = _word_indices_and_masks(keys, level, sizes[shard_ids])
        hits = np.flatnonzero((words[offsets[shard_ids] + word_idx] & masks) == masks)
        if not len(hits):
            break
        keys = keys[hits]
        shard_ids = shard_ids[hits]
        active_idx = active_idx[hits]
        levels[active_idx] = level
    return levels


def _word_indices_and_masks(
    keys: np.ndarray, level: int, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys + np.uint64(level * int(GOLDEN_RATIO_64) % 2**64))
    masks = np.zeros(len(keys), np.uint64)
    for hash_idx in range(_NUM_HASHES):
        masks |= np.uint64(1) << ((hashes >> (6 * hash_idx)) & 63)
    return (((hashes >> 32) * n_words) >> 32).view(np.int64), masks
