"""Joins of large, skewed tables with each other and with the site, sensor and model dimension tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimecast.files import SharedPath
from rimecast.functions.clock import build_timezone_columns

NUM_SALT_BUCKETS = 16

# This much file input expands to roughly a hundred megabytes of hourly rows in memory.
_FILE_BYTES_PER_TASK = 4 << 20
_MAX_FILES_TO_STAT = 200


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the files behind a catalog stay within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    A catalog that was not read from files has no known size and does not fit.
    """
    spark = df.sparkSession
    threshold = spark._jconf.autoBroadcastJoinThreshold()
    files = df.inputFiles()
    return bool(files) and all(
        size <= threshold
        for size in accumulate(SharedPath(spark, file).size() for file in files)
    )


def estimate_num_partitions(*dfs: DataFrame) -> int | None:
    """Estimate the number of partitions needed for the DataFrames' hourly rows, based on input file size.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, so it gives a task more sensor data than fits
    in memory. Returns None to defer to AQE if the files are unknown or need no more partitions than there are cores.
    """
    spark = dfs[0].sparkSession
    files = sorted({file for df in dfs for file in df.inputFiles()})
    if not files:
        return None
    mean_size = fmean(
        SharedPath(spark, file).size()
        for file in files[:: math.ceil(len(files) / _MAX_FILES_TO_STAT)]
    )
    num_partitions = math.ceil(len(files) * mean_size / _FILE_BYTES_PER_TASK)
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``keys``, using the partition count from ``estimate_num_partitions`` if there is one."""
    return (
        df.repartition(*keys)
        if num_partitions is None
        else df.repartition(num_partitions, *keys)
    )


def pre_partition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition once for several downstream steps that each group by a superset of ``keys``.

    A union of DataFrames with the same partition count preserves the partitioning. No-op if ``num_partitions`` is None.
    """
    return (
        df if num_partitions is None else repartition_by_keys(df, keys, num_partitions)
    )


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension table, handling skewed join keys.

    Dimension tables grow with the fleet, so one is broadcast only if it is small, or is ``no_larger_than`` a table that
    is. Otherwise the join key is salted with a hash of the ``spread_by`` column. No downstream step can reuse the
    salted partitioning, which leaves AQE free to split any partition that is still too large.
    """
    if fits_broadcast(dimension if no_larger_than is None else no_larger_than):
        return facts.join(F.broadcast(dimension), list(keys), how)
    salted_facts = facts.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS)).cast("int")
    )
    salted_dimension = dimension.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_facts.join(salted_dimension, [*keys, "salt"], how).drop("salt")


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, which can spill to disk, for two tables that both grow with the readings.

    Sensor data compresses so well that Spark would otherwise consider millions of rows small enough to broadcast.
    """
    return left.join(right.hint("merge"), list(keys), how)


def get_input_sensors(sensors: DataFrame) -> DataFrame:
    """Return the input sensors, excluding the entities that predictions are published to."""
    return sensors.where("sensor_role = 'input'")


def get_site_timezones(sites: DataFrame) -> DataFrame:
    """Return each site with the timezone columns required by the local time functions."""
    return sites.select("site_id", *build_timezone_columns())


def with_site_timezone(
    facts: DataFrame, sites: DataFrame, spread_by: str = "ts", how: str = "inner"
) -> DataFrame:
    """Add the site's timezone columns to each row. An inner join drops rows from unknown sites."""
    return skew_aware_join(
        facts, get_site_timezones(sites), ["site_id"], spread_by, how
    )
