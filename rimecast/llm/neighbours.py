"""Approximate maximum inner product search (MIPS) over balanced posting lists (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are replicated to a few more.
A query traverses the centroid graph and probes the lists whose distance is within a ratio of the nearest. That ratio is
tuned against brute-force search to reach the target recall. Vectors are augmented with one extra coordinate that places
them on a sphere, which reduces MIPS to nearest neighbour search.

Vectors are rows of (vec_id, embedding). A row is ignored if its id or vector is null, or if the vector is zero,
contains a null or non-finite value, or does not have the most common dimension. Duplicate ids keep their best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rimecast.llm import centroids as memory
from rimecast.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    is_run_start,
    owners,
    position_in_run,
    run_offsets,
)
from rimecast.llm.frames import stage_to_parquet

NEIGHBOURS, TARGET_RECALL = 20, 0.97
_HITS_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"
_BEAM_WIDTH = 8


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building a vector index.

    Centroids are fitted on at most ``sample_size`` vectors. Their number is the square root of the row count, capped at
    a quarter of the sample. A vector is assigned to up to ``replicas`` posting lists whose distance is within
    ``boundary_ratio`` of the nearest. A long list is split into pages of about ``page_size`` vectors, and its queries
    into blocks of the same size.
    """

    sample_size: int = 50_000
    replicas: int = 4
    boundary_ratio: float = 1.1
    page_size: int = 2048
    seed: int = 42


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their posting ``lists``, plus the centroids and graph used to route queries."""

    vectors: DataFrame
    centroids: np.ndarray
    graph: memory.Graph
    largest_norm: float
    page_size: int

    @property
    def dimensions(self) -> int:
        return self.centroids.shape[1] - 1


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index of all valid vectors. The result is deterministic and independent of row order."""
    dimension_stats = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("size"))
        .agg(F.count("*").alias("n"), F.max("norm"))
    )
    dimensions, n_rows, largest_norm = dimension_stats.orderBy(
        F.desc("n"), "size"
    ).first() or (0, 0, 1.0)
    valid_vectors = _filter_valid_vectors(vectors, dimensions).drop("norm")
    points = _augment_vectors(
        _embedding_matrix(
            _sample_by_hash(
                valid_vectors.select("embedding"), settings.sample_size, n_rows
            ),
            dimensions,
        ),
        largest_norm,
    )
    n_lists = max(1, min(math.isqrt(n_rows), len(points) // 4))
    rng = np.random.default_rng(settings.seed)
    centroids = (
        memory.fit_balanced_centroids(points, n_lists, rng)
        if n_rows
        else np.zeros((1, 1))
    )
    assign_lists = partial(
        _assign_posting_lists,
        vectors.sparkSession.sparkContext.broadcast(centroids),
        largest_norm,
        settings,
    )
    indexed_vectors = stage_to_parquet(
        valid_vectors.mapInArrow(assign_lists, _schema_with_lists(valid_vectors))
    )
    return VectorIndex(
        indexed_vectors,
        centroids,
        memory.build_neighbour_graph(centroids),
        largest_norm,
        settings.page_size,
    )


def tune_ratio(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    recall: float = TARGET_RECALL,
    sample_size: int = 256,
) -> float:
    """Return the smallest distance ratio that reaches the target ``recall`` on a sample of queries.

    The ground truth comes from a brute-force search for at most ``sample_size`` queries.
    """
    valid_queries = _filter_valid_vectors(queries, index.dimensions).drop("norm")
    sample = _sample_by_hash(valid_queries, sample_size, valid_queries.count())
    search_partition = partial(
        _brute_force_search,
        queries.sparkSession.sparkContext.broadcast(sample),
        k,
        index.page_size,
    )
    ground_truth = _rank_hits(
        index.vectors.mapInArrow(search_partition, _HITS_SCHEMA), k
    )
    # Safe to broadcast: at most k rows per sampled query.
    neighbour_lists = index.vectors.join(F.broadcast(ground_truth), "vec_id").select(
        "query_id", "vec_id", "lists"
    )
    distances = memory.pairwise_distances(
        _augment_queries(_embedding_matrix(sample, index.dimensions)), index.centroids
    )
    ratios = dict(
        zip(
            sample["vec_id"].to_pylist(),
            distances / distances.min(axis=1, keepdims=True),
        )
    )
    neighbours = (
        neighbour_lists.groupBy("query_id", "vec_id").agg(F.min("lists")).collect()
    )
    required_ratios = [
        ratios[query_id][list_ids].min() for query_id, _, list_ids in neighbours
    ]
    return float(np.quantile(required_ratios or [1.0], recall, method="higher")) * (
        1 + 1e-9
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    ratio: float | None = None,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the top ``k`` vectors found per query, excluding the query's own id.

    The score is the inner product of the original vectors, summed sequentially in double precision. Ties are broken by
    the smaller id. Enough lists are always probed to return ``k`` results if the index has that many. ``ratio``
    defaults to the result of ``tune_ratio``, and an infinite ratio makes the search exact.
    """
    ratio = ratio or tune_ratio(index, queries, k)
    valid_queries = _filter_valid_vectors(queries, index.dimensions).drop("norm")
    routing_broadcast = queries.sparkSession.sparkContext.broadcast(
        (index.centroids, index.graph)
    )
    route = partial(
        _route_queries, routing_broadcast, ratio, _min_lists_to_probe(index, k)
    )
    probes = _explode_posting_lists(
        stage_to_parquet(
            valid_queries.mapInArrow(route, _schema_with_lists(valid_queries))
        )
    )
    postings = _explode_posting_lists(
        stage_to_parquet(prune_duplicate_vectors(index.vectors, k))
    )

    n_buckets = F.ceil(F.count("*") / index.page_size)
    page_counts = postings.groupBy("list").agg(n_buckets.alias("page"))
    block_counts = probes.groupBy("list").agg(n_buckets.alias("block"))
    # Safe to broadcast: at most one row per centroid.
    layout = F.broadcast(stage_to_parquet(page_counts.join(block_counts, "list")))

    def search_tile(block: pa.Table, page: pa.Table) -> pa.Table:
        return pa.table(_top_k_in_page(block, page, k))

    tiles = _group_by_tile(probes, layout, "block", "page").cogroup(
        _group_by_tile(postings, layout, "page", "block")
    )
    return _rank_hits(tiles.applyInArrow(search_tile, _HITS_SCHEMA), k)


def prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot be in the top ``k`` of any query.

    Identical vectors tie and ties are broken by the smaller id, so only their ``k + 1`` smallest ids are needed; the
    extra one allows for excluding the query's own id. Each task applies this limit before the shuffle, so a large group
    of duplicates is neither sent to a single task nor compared with itself.
    """
    window = Window.partitionBy("embedding").orderBy("vec_id")
    helper_columns = {
        "place": F.dense_rank().over(window),
        "repeated": F.row_number().over(window) > F.rank().over(window),
    }
    return (
        vectors.withColumns(helper_columns)
        .where((F.col("place") <= k + 1) & ~F.col("repeated"))
        .drop(*helper_columns)
    )


def _explode_posting_lists(df: DataFrame) -> DataFrame:
    return df.select("vec_id", "embedding", F.explode("lists").alias("list"))


def _group_by_tile(
    df: DataFrame, layout: DataFrame, salt_col: str, replicate_col: str
) -> GroupedData:
    """Group by tile, hashing each row to one ``salt_col`` bucket and copying it to every ``replicate_col`` bucket."""
    salted = df.join(layout, "list").withColumn(
        salt_col, F.pmod(F.xxhash64("vec_id", "embedding"), F.col(salt_col))
    )
    return salted.withColumn(
        replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
    ).groupBy("list", "page", "block")


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    df = vectors.select(
        F.col("vec_id").cast("long"), "embedding", F.sqrt(squared_norm).alias("norm")
    )
    df = df.where(F.col("vec_id").isNotNull() & (F.abs(F.log("norm")) < math.inf))
    return df if dimensions is None else df.where(F.size("embedding") == dimensions)


def _schema_with_lists(df: DataFrame) -> str:
    return f"vec_id bigint, embedding {df.schema['embedding'].dataType.simpleString()}, lists array<int>"


def _sample_by_hash(df: DataFrame, size: int, n_rows: int) -> pa.Table:
    """Sample the distinct rows with the smallest hashes, pre-filtering rows that are very unlikely to qualify."""
    hash_fraction = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    sample = (
        df.where(hash_fraction * n_rows <= 2 * size)
        .distinct()
        .orderBy(hash_fraction)
        .limit(size)
        .toArrow()
    )
    return sample if len(sample) else df.orderBy(hash_fraction).limit(1).toArrow()


def _embedding_matrix(
    batch: pa.Table | pa.RecordBatch, dimensions: int = -1
) -> np.ndarray:
    return (
        np.asarray(pc.list_flatten(batch["embedding"]))
        .astype(np.float64)
        .reshape(len(batch), dimensions)
    )


def _augment_vectors(vectors: np.ndarray, largest_norm: float) -> np.ndarray:
    scaled = vectors / largest_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        ]
    )


def _min_lists_to_probe(index: VectorIndex, k: int) -> int:
    """Return how many lists to probe so that any choice of lists contains ``k`` ids besides the query's own."""
    primary_list_counts = (
        index.vectors.groupBy("vec_id")
        .agg(F.min(F.col("lists")[0]).alias("home"))
        .groupBy("home")
        .count()
    )
    sizes = sorted(size for _, size in primary_list_counts.collect())
    n_empty = len(index.centroids) - len(sizes)
    return max(_BEAM_WIDTH, n_empty + int(np.searchsorted(np.cumsum(sizes), k + 1)) + 1)


def _assign_posting_lists(
    centroids: Broadcast,
    largest_norm: float,
    settings: IndexSettings,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        list_ids, distances = memory.find_nearest_centroids(
            _augment_vectors(_embedding_matrix(batch), largest_norm),
            centroids.value,
            settings.replicas,
        )
        is_assigned = distances <= settings.boundary_ratio * distances[:, :1]
        yield batch.append_column(
            "lists",
            list_array(
                list_ids[is_assigned], lengths_to_offsets(is_assigned.sum(axis=1))
            ),
        )


def _route_queries(
    shared: Broadcast, ratio: float, beam: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centroids, graph = shared.value
    for block in (
        batch[row_slice]
        for batch in batches
        for row_slice in memory.row_block_slices(len(batch), 8 * len(centroids))
    ):
        selected = memory.search_graph(
            _augment_queries(_embedding_matrix(block)), centroids, graph, ratio, beam
        )
        list_ids = np.nonzero(selected)[1].astype(np.int32)
        yield block.append_column(
            "lists", list_array(list_ids, lengths_to_offsets(selected.sum(axis=1)))
        )


def _brute_force_search(
    queries: Broadcast, k: int, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), size):
            yield _top_k_in_page(queries.value, batch.slice(start, size), k)


def _top_k_in_page(
    block: pa.Table, page: pa.Table | pa.RecordBatch, k: int
) -> pa.RecordBatch:
    query_ids = np.asarray(block["vec_id"])
    ids = np.asarray(page["vec_id"])
    if not len(block) or not len(page):
        return _top_hits(query_ids[:0], ids[:0], np.empty(0), k)
    queries = _embedding_matrix(block)
    vectors = _embedding_matrix(page)
    is_not_self = query_ids[:, None] != ids
    approx_scores = np.where(is_not_self, queries @ vectors.T, -np.inf)
    n_candidates = min(len(ids), k + len(ids) - len(np.unique(ids)))
    # Rounding in a matrix product varies by position, so candidates are rescored with a fixed summation order.
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    query_idx, vector_idx = np.nonzero(
        is_not_self
        & (
            approx_scores
            >= (
                np.partition(approx_scores, -n_candidates, axis=1)[:, -n_candidates]
                - tolerance
            )[:, None]
        )
    )
    scores = np.zeros(len(query_idx))
    for query_values, vector_values in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_values[query_idx] * vector_values[vector_idx]
    return _top_hits(query_ids[query_idx], ids[vector_idx], scores, k)


def _top_hits(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return one row per query with its top ``k`` distinct ids in rank order."""
    order = np.lexsort((ids, query_ids))
    run_starts = np.flatnonzero(
        is_run_start(query_ids[order]) | is_run_start(ids[order])
    )
    query_ids = query_ids[order[run_starts]]
    ids = ids[order[run_starts]]
    scores = np.maximum.reduceat(scores[order], run_starts)
    order = np.lexsort((-scores, query_ids))[position_in_run(query_ids) < k]
    offsets = run_offsets(query_ids[order])
    hits = {
        "ids": list_array(ids[order], offsets),
        "scores": list_array(scores[order], offsets),
    }
    return pa.record_batch({"query_id": query_ids[order][offsets[:-1]], **hits})


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    top_hits = (
        hits.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(partial(_merge_sorted_hits, k), _HITS_SCHEMA)
    )
    ranked_hits = top_hits.select(
        "query_id", F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "hit")
    )
    return ranked_hits.selectExpr(
        "query_id", "place + 1 AS rank", "hit.ids AS vec_id", "hit.scores AS score"
    )


def _merge_sorted_hits(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge hits that are sorted by query. Only the top hits of a batch's last query carry over to the next batch."""
    carryover = None
    for batch in batches:
        if carryover is not None:
            batch = pa.concat_batches([carryover.cast(batch.schema), batch])
        (ids, offsets), scores = flatten_lists(batch["ids"]), batch["scores"].flatten()
        top_hits = _top_hits(
            batch["query_id"].to_numpy()[owners(offsets)],
            ids.to_numpy(),
            scores.to_numpy(),
            k,
        )
        yield top_hits[:-1]
        carryover = top_hits[-1:]
    if carryover is not None:
        yield carryover
