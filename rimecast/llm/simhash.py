"""Near-duplicate detection with SimHash, using an exact tiled comparison of fingerprints.

Distinct fingerprints are grouped into tiles by popcount. The difference in popcounts is a lower bound on Hamming
distance, so only tiles whose popcounts are within the radius are compared. The bound also holds for the summed popcount
differences of halves, quarters or bytes, and these finer tiles are used when the corpus is large enough to fill them.
At radius 4, pruning leaves between 1/3 and 1/200 of all pairs, at one to two nanoseconds each. Exact duplicates add no
comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimecast.llm.arrays import (
    expand_ranges,
    hash_slices,
    lengths_to_offsets,
    owners,
    run_offsets,
    rebatch_by_text_size,
)
from rimecast.llm.components import find_connected_components, union_edges
from rimecast.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    key_by_document,
    get_shuffle_partitions,
    stage_to_parquet,
)
from rimecast.llm.words import SPLIT_ON_WHITESPACE, split_words
from rimecast.operators.lookup import sort_merge_join

SHINGLE_WORDS, RADIUS, TILE_SIZE = 4, 4, 16_384
_SEED = 42
_CHUNK_BYTES = 1 << 20
_PAIR_BATCH_SIZE = 1 << 16
_MAX_NEIGHBOUR_CELLS = 4096


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group near-duplicate documents, returning one (doc_id, fingerprint, component_id) row per input row.

    Fingerprints within Hamming distance ``radius`` are linked, and each connected component is labelled with its
    smallest doc_id. Text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has
    fingerprint 0, which is linked like any other. A bit set in exactly half of the shingle hashes resolves to 0.

    Rows with null or duplicate ids are linked by text alone, and a component with only null ids has a null
    component_id. The result does not depend on ``tile_size``.
    """
    components_df = _assign_components(docs, shingle_words, radius, tile_size)
    return components_df.select(
        F.col("doc.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each component, preserving all columns."""
    components_df = _assign_components(docs, shingle_words, radius, tile_size)
    leaders_df = stage_to_parquet(
        components_df.where("doc = leader").groupBy("doc").count()
    )
    keyed_df = key_by_document(docs)
    deduped_df = sort_merge_join(
        keyed_df, leaders_df.where("count = 1"), ["doc"], "left_semi"
    )
    duplicates_df = leaders_df.where("count > 1")
    if not duplicates_df.isEmpty():
        deduped_df = deduped_df.unionByName(
            keyed_df.join(duplicates_df, "doc", "left_semi").dropDuplicates(["doc"])
        )
    return deduped_df.select("row.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each row's key, fingerprint and ``leader``, the smallest key in its component (null ids last)."""
    if shingle_words < 1 or radius < 0 or tile_size < 1:
        raise ValueError(
            "shingle_words and tile_size must be positive, and radius must not be negative"
        )
    texts_df = docs.select(document_key(), "text")
    fingerprints_df = stage_to_parquet(
        texts_df.mapInArrow(
            partial(_fingerprint_partition, shingle_words),
            f"{DOCUMENT_KEY}, fingerprint bigint",
        )
    )
    roots_df = find_connected_components(
        link_similar_fingerprints(fingerprints_df, radius, tile_size)
    ).withColumnRenamed("node", "fingerprint")
    components_df = stage_to_parquet(
        fingerprints_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    min_doc_key = F.min(F.struct(F.col("doc.id").isNull(), "doc"))["doc"]
    return components_df.join(
        stage_to_parquet(
            components_df.groupBy("root").agg(min_doc_key.alias("leader"))
        ),
        "root",
    )


def _fingerprint_partition(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "fingerprint": compute_fingerprints(batch["text"], shingle_words),
            }
        )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = split_words(texts, SPLIT_ON_WHITESPACE)
    n_words = np.diff(words.text_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = owners(lengths_to_offsets(n_shingles))
    starts = expand_ranges(words.text_offsets[:-1], n_shingles)
    ends = np.minimum(starts + shingle_words, words.text_offsets[text_indices + 1])
    hashes = hash_slices(
        words.data, words.word_offsets[starts], words.word_offsets[ends] - 1, _SEED
    )

    # A histogram of each hash byte yields the votes for eight bits at once.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    text_indices <<= 8
    votes = [
        np.bincount(text_indices + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(votes) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view(np.int64)
        .ravel()
    )


def link_similar_fingerprints(
    fingerprints_df: DataFrame, radius: int, tile_size: int, n_parts: int | None = None
) -> DataFrame:
    """Return edges (a, b) connecting all fingerprints within ``radius``, as one spanning forest per tile pair.

    Each fingerprint is split into ``n_parts`` parts. A tile's ``cell`` packs their popcounts, one per byte.
    """
    distinct_df = stage_to_parquet(fingerprints_df.select("fingerprint").distinct())
    n_parts = n_parts or _choose_num_parts(distinct_df.count(), radius, tile_size)
    width = 64 // n_parts
    parts = (
        F.shiftrightunsigned(F.shiftleft("fingerprint", width * part), 64 - width)
        for part in range(n_parts)
    )
    bucketed_df = distinct_df.withColumn(
        "cell",
        sum(F.bit_count(bits).cast("long") * 256**i for i, bits in enumerate(parts)),
    )
    cells_df = stage_to_parquet(
        bucketed_df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_size).alias("n_tiles")
        )
    )
    tiles_df = stage_to_parquet(
        bucketed_df.join(cells_df, "cell")
        .groupBy(
            "cell", F.pmod(F.xxhash64("fingerprint"), F.col("n_tiles")).alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    cell_offsets = F.lit(
        [offset for offset in _neighbour_cell_offsets(n_parts, radius) if offset >= 0]
    )
    candidates_df = (
        tiles_df.select("cell", "tile", F.explode(cell_offsets).alias("step"))
        .withColumn("other_cell", F.col("cell") + F.col("step"))
        .join(cells_df.withColumnRenamed("cell", "other_cell"), "other_cell")
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .where("step > 0 OR tile <= other_tile")
    )
    other_tiles_df = tiles_df.toDF("other_cell", "other_tile", "others")
    tile_pairs_df = candidates_df.join(tiles_df, ["cell", "tile"]).join(
        other_tiles_df, ["other_cell", "other_tile"]
    )
    # Tile pairs are small but CPU-intensive, so AQE must not coalesce these partitions by size.
    repartitioned_df = tile_pairs_df.select("members", "others").repartition(
        get_shuffle_partitions(fingerprints_df)
    )
    return repartitioned_df.mapInArrow(
        partial(_link_tile_pairs, radius), "a bigint, b bigint"
    )


def _choose_num_parts(n_fingerprints: int, radius: int, tile_size: int) -> int:
    """Choose the largest part count where a typical cell fills a quarter tile and stays within the neighbour limit."""

    def is_feasible(n_parts: int) -> bool:
        same_cell_probability = (math.pi * 64 / n_parts) ** (-n_parts / 2)
        n_neighbours = sum(
            2**n * math.comb(n_parts, n) * math.comb(radius, n)
            for n in range(n_parts + 1)
        )
        return (
            n_fingerprints * same_cell_probability >= tile_size / 4
            and n_neighbours <= _MAX_NEIGHBOUR_CELLS
        )

    return next(filter(is_feasible, (8, 4, 2)), 1)


def _neighbour_cell_offsets(n_parts: int, radius: int) -> list[int]:
    """Return the offsets between cells whose popcounts are within L1 distance ``radius``."""
    if n_parts == 0:
        return [0]
    return [
        256 * high_offset + delta
        for delta in range(-radius, radius + 1)
        for high_offset in _neighbour_cell_offsets(n_parts - 1, radius - abs(delta))
    ]


def _link_tile_pairs(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["members"], batch["others"]):
            tiles = (tile.values.to_numpy().view(np.uint64) for tile in (left, right))
            a, b = link_tiles(*tiles, radius)
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def link_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the cross-tile pairs within ``radius``, as two arrays of edge endpoints.

    The popcount bound that prunes tiles also applies to each half of a fingerprint, pruning blocks within the tiles.
    """
    nodes = np.union1d(left, right)
    roots = np.arange(len(nodes))
    left = left[np.lexsort(_popcount_per_half(left))]
    left_popcounts = _popcount_per_half(left)
    right_popcounts = _popcount_per_half(right)
    for start, stop in pairwise(
        run_offsets(64 * left_popcounts[1] + left_popcounts[0])
    ):
        candidates = right[
            np.abs(right_popcounts - left_popcounts[:, [start]]).sum(axis=0) <= radius
        ]
        block_size = 1 + _PAIR_BATCH_SIZE // (1 + len(candidates))
        for block_start in range(start, stop, block_size):
            block = left[block_start : min(block_start + block_size, stop)]
            distances = np.bitwise_count(block[:, None] ^ candidates)
            if distances.min(initial=255) <= radius:
                row, column = np.divmod(
                    np.flatnonzero(distances <= radius), len(candidates)
                )
                union_edges(
                    roots,
                    np.searchsorted(nodes, block[row]),
                    np.searchsorted(nodes, candidates[column]),
                )
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _popcount_per_half(tile: np.ndarray) -> np.ndarray:
    return np.bitwise_count([tile >> 32, tile << 32]).astype(np.int16)
