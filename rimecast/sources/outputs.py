"""Output tables shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimecast.keys import SERIES_KEY, SITE_KEY
from rimecast.operators.messages import MESSAGE_SCHEMA
from rimecast.operators.readings import filter_valid_readings, usable_readings
from rimecast.settings import DEFAULTS, Settings
from rimecast.sources.partitioned import PartitionedTable
from rimecast.sources.tables import read_tables

PREDICTION_SCHEMA = (
    "site_id bigint, target_date date, feature_day date, prediction int, p_freezing double, confidence double, "
    "verdict string"
)
_HISTORY_SCHEMA = (
    "site_id bigint, sensor string, ts timestamp, reading double, origin string, fetched_at timestamp, "
    "pull_id bigint, local_day date"
)


class HistoryTable(PartitionedTable):
    """Sensor history with a series index, updated on every change so jobs can list series without a full scan."""

    def series(self) -> DataFrame:
        """The (site_id, sensor) pairs that have a row. After an overwrite, the first call lists them anew."""
        if not self._series_list.exists():
            self._series_list.create_if_missing(
                self.read().select(*SERIES_KEY).distinct()
            )
        return self._series_list.read()

    def start_with(self, df: DataFrame, series: DataFrame | None = None) -> None:
        """Initialize the table and its index if the table is missing. ``series`` defaults to the series in ``df``."""
        if not self.exists():
            self._series_list.overwrite(
                df.select(*SERIES_KEY).distinct() if series is None else series
            )
            self.create_if_missing(df)

    @property
    def _series_list(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.path}/_lists/series",
            "site_id bigint, sensor string",
            None,
            SERIES_KEY,
        )

    def _publish(
        self,
        overwrite_df: DataFrame,
        append_df: DataFrame,
        overwrite_partitions: list[str],
        change_id: str,
    ) -> None:
        series_index = self._series_list
        if series_index.exists():
            series_index.append(
                lambda: overwrite_df.union(append_df)
                .select(*SERIES_KEY)
                .subtract(series_index.read())
            )
        super()._publish(overwrite_df, append_df, overwrite_partitions, change_id)


def get_history_table(
    spark: SparkSession,
    output_dir: str,
    settings: Settings = DEFAULTS,
    name: str = "history",
) -> HistoryTable:
    """Return the history table, partitioned by local day and sorted by series and timestamp.

    ``origin`` is ``stored``, ``pulled`` or ``csv``.
    """
    path = f"{output_dir}/{name}"
    sort_columns = (*SERIES_KEY, "ts")
    return HistoryTable(
        spark,
        path,
        _HISTORY_SCHEMA,
        "local_day",
        sort_columns,
        settings.buckets_per_period,
    )


def with_origin(readings: DataFrame, origin: str) -> DataFrame:
    """Add an ``origin`` column recording how the readings were ingested into the history table."""
    return readings.withColumn("origin", F.lit(origin))


def open_history(
    spark: SparkSession, data_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> HistoryTable:
    """Return the history table in ``output_dir``, initializing it from the usable stored readings on first use."""
    table = get_history_table(spark, output_dir, settings)
    if not table.exists():
        readings, sites = read_tables(spark, data_dir, "readings", "sites")
        series = (
            filter_valid_readings(readings)
            .select(*SERIES_KEY)
            .distinct()
            .join(sites.select(*SITE_KEY).distinct(), "site_id")
        )
        table.start_with(
            with_origin(usable_readings(readings, sites), "stored"), series
        )
    return table


def get_prediction_table(
    spark: SparkSession,
    output_dir: str,
    settings: Settings = DEFAULTS,
    name: str = "predictions",
) -> PartitionedTable:
    """Return the prediction table: one row per site and target date, partitioned by target date."""
    path = f"{output_dir}/{name}"
    return PartitionedTable(
        spark,
        path,
        PREDICTION_SCHEMA,
        "target_date",
        SITE_KEY,
        settings.buckets_per_period,
    )


def get_outbox_table(
    spark: SparkSession, output_dir: str, settings: Settings = DEFAULTS
) -> PartitionedTable:
    """Return the table of messages pending delivery, stored as JSON Lines and partitioned by target date."""
    path = f"{output_dir}/outbox"
    sort_columns = ("site_id", "message_id")
    return PartitionedTable(
        spark,
        path,
        MESSAGE_SCHEMA,
        "target_date",
        sort_columns,
        settings.buckets_per_period,
        "json",
    )
