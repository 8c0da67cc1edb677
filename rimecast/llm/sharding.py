"""Sharding by Hilbert clustering on several metadata columns, enabling data skipping for filters on any of them.

Each column is quantised into cells with roughly equal row counts. Rows are sorted by the Hilbert index of their cell
and split into equally sized shards. Full rows are shuffled only once; all other steps operate on their keys.

Each task sorts one contiguous range of the curve, so each file also covers a contiguous range. Ranges are balanced by
bytes rather than row count, because clustering on document size groups the largest documents together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate, product
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimecast.llm.frames import get_shuffle_partitions, stage_to_parquet

N_SHARDS, CELL_BITS = 16, 6
_MAX_CURVE_BITS = 40
# Approximate per-row overhead in a sort, excluding the text.
_ROW_BYTES = 128


def write_shards(
    docs: DataFrame,
    base_path: str,
    dimensions: Sequence[str],
    n_shards: int = N_SHARDS,
    cell_bits: int = CELL_BITS,
) -> DataFrame:
    """Write the result of ``assign_shards`` to ``<base_path>/shards`` in slot order and return the written table.

    Per-shard min/max statistics for each dimension are written to ``<base_path>/bounds``. ``base_path`` must be a new
    directory.
    """
    sharded_df = assign_shards(docs, dimensions, n_shards, cell_bits)
    writer = sharded_df.sortWithinPartitions("shard", "slot").write.option(
        "compression", "zstd"
    )
    # An empty partitioned table has no data files, so its schema would be lost.
    writer.parquet(
        f"{base_path}/shards", partitionBy=None if docs.isEmpty() else "shard"
    )
    written_df = docs.sparkSession.read.parquet(f"{base_path}/shards")
    bounds_cols = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    written_df.groupBy("shard").agg(*bounds_cols).write.parquet(f"{base_path}/bounds")
    return written_df


def find_matching_shards(
    spark: SparkSession, base_path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> list[int]:
    """Return the ids of shards whose bounds overlap the inclusive range of every dimension in ``ranges``."""
    bounds_df = spark.read.parquet(f"{base_path}/bounds")
    for name, (low, high) in ranges.items():
        bounds_df = bounds_df.where(
            (F.col(name)["low"] <= high) & (F.col(name)["high"] >= low)
        )
    return sorted(row.shard for row in bounds_df.select("shard").collect())


def read_shards(
    spark: SparkSession, base_path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows within the inclusive ``ranges``, scanning only the matching shards."""
    df = spark.read.parquet(f"{base_path}/shards").where(
        F.col("shard").isin(find_matching_shards(spark, base_path, ranges))
    )
    return reduce(
        DataFrame.where,
        (F.col(name).between(*bounds) for name, bounds in ranges.items()),
        df,
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int = N_SHARDS,
    cell_bits: int = CELL_BITS,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, replacing any columns with those names.

    Shard row counts differ by at most one. Dimensions may be of any orderable type, and nulls map to the first cell.
    Ties within a cell are broken by a hash of doc_id and text, which spreads a skewed cell across many tasks. Duplicate
    rows each get their own slot. The result does not depend on the order or partitioning of the input.
    """
    curve_bits = cell_bits * len(dimensions)
    if n_shards < 1 or not 0 < curve_bits <= _MAX_CURVE_BITS:
        raise ValueError(
            f"there must be a shard, and 1 to {_MAX_CURVE_BITS} bits over all dimensions"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    axis_cols = (F.col(name).alias(axis) for name, axis in zip(dimensions, axes))
    weight = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
    ).alias("weight")
    rows_df = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64("doc_id", "text").alias("tie"),
        weight,
        *axis_cols,
    )
    keys_df = stage_to_parquet(rows_df.drop("row"))

    @F.arrow_udf("long")
    def sort_key(tiebreaker: pa.Array, *cells: pa.Array) -> pa.Array:
        tie_bits = 63 - curve_bits
        return pa.array(
            (hilbert_index(cells, cell_bits) << tie_bits)
            | (tiebreaker.to_numpy() & ((1 << tie_bits) - 1))
        )

    cells = (
        _compute_equi_depth_bounds(keys_df, axis, 1 << cell_bits).part_of(F.col(axis))
        for axis in axes
    )
    key = sort_key("tie", *cells).alias("key")
    bounds = _compute_equi_depth_bounds(
        stage_to_parquet(keys_df.select(key, "weight")),
        "key",
        get_shuffle_partitions(docs),
        F.col("weight"),
    )
    bucketed_df = rows_df.select("row", "tie", key).withColumn(
        "range", bounds.place_of(F.col("key"))
    )
    rank_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "tie")) - 1
    )
    sharded_df = (
        bucketed_df.repartitionById(len(bounds.parts), "range")
        .withColumn(
            "rank", F.get(F.lit(bounds.before), "range").cast("long") + rank_in_range
        )
        .withColumn("shard", F.expr(f"rank * {n_shards} div {max(1, bounds.total)}"))
        .withColumn(
            "slot",
            F.expr(f"rank - (shard * {bounds.total} + {n_shards - 1}) div {n_shards}"),
        )
    )
    input_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    )
    return sharded_df.select(*input_cols, F.col("shard").cast("int"), "slot")


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute Hilbert indices from one array of ``bits``-bit coordinates per dimension (Skilling, 2004)."""
    axes = np.array(cells, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # In the upper half of an axis, invert the first axis's low bits; otherwise swap the two axes' low bits.
            is_upper_half = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask
            axis ^= np.where(is_upper_half, 0, swap_mask)
            axes[0] ^= np.where(is_upper_half, low_mask, swap_mask)
    # The interleaved bits are the Gray code of the index.
    index = np.zeros_like(axes[0])
    for level, axis in product(reversed(range(bits)), axes):
        index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


class _RangeBounds(NamedTuple):
    """Boundaries of one or more range partitions of a column.

    For each range, ``parts`` holds its id, ``lowest`` its lower bound and ``before`` the number of preceding rows.
    """

    parts: list[int]
    lowest: list
    before: list[int]
    total: int

    def part_of(self, value: Column) -> Column:
        """Return the id of the range containing ``value``. Ids may have gaps after a heavily weighted value."""
        return F.get(F.lit(self.parts), self.place_of(value)).cast("long")

    def place_of(self, value: Column) -> Column:
        """Return the list index of the range containing ``value``, using binary search."""
        if len(self.parts) == 1:
            return F.lit(0)

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(F.lit(self.lowest), index + step) <= value, index + step
            ).otherwise(index)

        step_sizes = F.lit(
            [1 << power for power in reversed(range(len(self.parts).bit_length()))]
        )
        return F.aggregate(step_sizes, F.lit(0), advance)


def _compute_equi_depth_bounds(
    df: DataFrame, column: str, n_parts: int, weight: Column | int = 1
) -> _RangeBounds:
    """Compute exact bounds that split non-null values into at most ``n_parts`` ranges of roughly equal total weight."""
    grouped = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
    counts_df = grouped.agg(
        F.count("*").alias("n_rows"), F.sum(F.lit(weight)).alias("weight")
    )
    counts_df = stage_to_parquet(
        counts_df.repartitionByRange("value").withColumn("task", F.spark_partition_id())
    )
    task_totals = (
        counts_df.groupBy("task")
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", "weight")))
        .collect()
    )
    if not task_totals:
        return _RangeBounds([0], [None], [0], 0)

    def exclusive_prefix_sum(name: str) -> Column:
        sums = {row.task: row[name] for row in task_totals}
        task_offsets = list(
            accumulate((sums.get(task, 0) for task in range(max(sums))), initial=0)
        )
        running_total = F.sum(name).over(Window.partitionBy("task").orderBy("value"))
        return F.get(F.lit(task_offsets), "task") + running_total - F.col(name)

    bounds = (
        counts_df.withColumns(
            {
                "before": exclusive_prefix_sum("n_rows"),
                "load": exclusive_prefix_sum("weight").cast("decimal(20)"),
            }
        )
        .groupBy(
            F.expr(f"load * {n_parts} div {sum(row.weight for row in task_totals)}")
        )
        .agg(F.min("value"), F.min("before"))
        .collect()
    )
    return _RangeBounds(
        *([bound[field] for bound in sorted(bounds)] for field in range(3)),
        sum(row.n_rows for row in task_totals),
    )
