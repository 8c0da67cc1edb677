"""Coverage of the stored sensor history, and selection of pulled readings for incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimecast.keys import (
    PULL_ORDER,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SERIES_TIMESTAMP_KEY,
    SITE_KEY,
)
from rimecast.operators.lookup import get_input_sensors, sort_merge_join


def get_series_days(readings: DataFrame) -> DataFrame:
    """Return the distinct local days on which each series has data."""
    return readings.select(*SERIES_DAY_KEY).distinct()


def compute_day_coverage(readings: DataFrame) -> DataFrame:
    """Compute the local date range and gap statistics of each series."""
    previous_day = F.lag("local_day").over(
        Window.partitionBy(*SERIES_KEY).orderBy("local_day")
    )
    daily_counts = (
        readings.groupBy(*SERIES_DAY_KEY)
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "hole",
            F.coalesce(F.datediff("local_day", previous_day) - 1, F.lit(0)).cast(
                "long"
            ),
        )
    )
    return daily_counts.groupBy(*SERIES_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("local_day").alias("first_day"),
        F.max("local_day").alias("last_day"),
        F.count("*").alias("n_days"),
        F.sum("hole").alias("n_missing_days"),
        F.max("hole").alias("longest_hole"),
        F.max_by("n_rows", "local_day").alias("n_last_day"),
    )


def flag_first_runs(
    sites: DataFrame, sensors: DataFrame, history: DataFrame
) -> DataFrame:
    """List each site's input sensors that are missing from the history, and set ``first_run`` if there are any."""
    stored = history.select(*SERIES_KEY, F.lit(True).alias("stored")).distinct()
    expected = get_input_sensors(sensors).join(stored, list(SERIES_KEY), "left")
    missing_sensor = F.when(F.col("stored").isNull(), F.col("sensor"))
    return (
        sites.join(expected, "site_id", "left")
        .groupBy("site_id")
        .agg(
            F.count("sensor").alias("n_expected"),
            F.count(missing_sensor).alias("n_missing"),
            F.array_join(F.sort_array(F.collect_list(missing_sensor)), ",").alias(
                "missing_sensors"
            ),
        )
        .withColumn("first_run", F.col("n_missing") > 0)
    )


def filter_unseen_days(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return the batch rows whose series and local day are not yet in the history."""
    return batch.join(get_series_days(history), list(SERIES_DAY_KEY), "left_anti")


def select_daily_inserts(
    batch: DataFrame, history: DataFrame, first_run_flags: DataFrame
) -> DataFrame:
    """Select a daily run's inserts: all unseen days on a first run, otherwise each series' last day if unseen.

    ``history`` only needs to cover the days in the batch.
    """
    last_day = F.max("local_day").over(Window.partitionBy(*SERIES_KEY))
    candidate_days = (
        get_series_days(batch)
        .withColumn("is_last", F.col("local_day") == last_day)
        .join(first_run_flags, "site_id")
        .where("first_run OR is_last")
    )
    return batch.join(
        filter_unseen_days(candidate_days, history), list(SERIES_DAY_KEY), "left_semi"
    )


def merge_pulled_totals(
    stored: DataFrame, pulled: DataFrame, group_keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Merge totals into one row per sensor and timestamp, summing the stored rows if any, otherwise the pulled rows."""
    column_mapping = {name: f"pulled_{name}" for name in ("n_readings", "reading_sum")}
    combined = stored.unionByName(
        pulled.withColumnsRenamed(column_mapping), allowMissingColumns=True
    )
    totals = (
        F.coalesce(F.sum(name), F.sum(fallback)).alias(name)
        for name, fallback in column_mapping.items()
    )
    return combined.groupBy("ts", *group_keys, "sensor").agg(*totals)


def filter_new_or_updated(pulled: DataFrame, history: DataFrame) -> DataFrame:
    """Return pulled readings that are new or supersede an older pull. Rows with no ``pull_id`` are never replaced."""
    stored_versions = history.groupBy(*SERIES_TIMESTAMP_KEY).agg(
        F.max(F.struct(*PULL_ORDER)).alias("holder"),
        F.expr("bool_and(pull_id IS NOT NULL) AS revisable"),
    )
    should_upsert = F.col("holder").isNull() | (
        F.col("revisable") & (F.struct(*PULL_ORDER) > F.col("holder"))
    )
    return (
        sort_merge_join(pulled, stored_versions, SERIES_TIMESTAMP_KEY, "left")
        .where(should_upsert)
        .select(pulled.columns)
    )


def compare_with_history(pulled: DataFrame, history: DataFrame) -> DataFrame:
    """Count the unchanged, changed, late and new pulled readings per series and day, once per timestamp."""
    overlapping_history = history.join(
        get_series_days(pulled), list(SERIES_DAY_KEY), "left_semi"
    )
    compare_cols = [*SERIES_DAY_KEY, "ts", "reading"]
    combined = pulled.select(*compare_cols, F.lit(True).alias("pulled")).union(
        overlapping_history.select(*compare_cols, F.lit(False))
    )
    value_flags = combined.groupBy(compare_cols).agg(
        F.expr("bool_or(pulled) AS pulled"), F.expr("bool_or(NOT pulled) AS stored")
    )
    timestamp_flags = value_flags.groupBy(*SERIES_DAY_KEY, "ts").agg(
        F.expr("bool_or(pulled) AS pulled"),
        F.expr("bool_or(stored) AS stored"),
        F.expr("bool_or(pulled AND stored) AS same"),
    )
    return timestamp_flags.groupBy(*SERIES_DAY_KEY).agg(
        F.expr("count_if(pulled) AS n_pulled"),
        F.expr("count_if(same) AS n_same"),
        F.expr("count_if(pulled AND stored AND NOT same) AS n_changed"),
        F.expr("if(bool_or(stored), count_if(NOT stored), 0) AS n_late"),
        F.expr("if(bool_or(stored), 0, count_if(NOT stored)) AS n_new"),
    )
