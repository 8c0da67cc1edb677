"""Partitioned tables that support incremental updates."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rimecast.files import SharedPath, cached


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week, the partition value for the hourly and daily tables."""
    return F.trunc(day, "week")


def with_static_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to overwrite the whole table, regardless of the session's partition overwrite mode."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "static")


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure an append with a unique attempt ID, so its commit excludes task output left by a killed process."""
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker."""
    return SharedPath(spark, f"{path}/_SUCCESS").exists()


def mark_write_complete(spark: SparkSession, path: str) -> None:
    """Write the ``_SUCCESS`` marker, which some committers and overwrite modes do not create."""
    SharedPath(spark, f"{path}/_SUCCESS").write_text("")


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer, file-based table partitioned by a date or integer column.

    If ``buckets`` is greater than one or there is no partition column, rows are also partitioned by a hash of
    ``site_id``. The bucket count is persisted when the table is created and is fixed from then on.

    Plain files have no transactions, so each change is staged in the hidden ``_changes`` directory before it is
    published to the table. If the job fails while publishing, the next change replays it. Changes with a
    ``change_id``, such as a streaming batch ID, are idempotent.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str | None
    order: Sequence[str]
    buckets: int = 1
    file_format: str = "parquet"

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        return is_write_complete(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return self._scan([self.path] if self.exists() else [])

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to, without scanning or listing any others."""
        return self._read_folders(self._folders_of(df) if self.exists() else [])

    def read_matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the stored rows that match a row of ``df`` on both partition and ``keys``."""
        return self.read_partitions_of(df).join(df, list(keys), "left_semi")

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        with_static_overwrite(self._writer(df)).save(self.path)
        self._store_layout()
        mark_write_complete(self.spark, self.path)

    def create_if_missing(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if not self.exists():
            self._store_layout()
            self._replace_folders(df)
            mark_write_complete(self.spark, self.path)

    def append(
        self, build_rows: Callable[[], DataFrame], change_id: str | None = None
    ) -> None:
        """Append rows without rewriting any file. ``build_rows`` runs after recovery, so it may read the table."""
        if self._begin(change_id):
            self._apply(build_rows(), [], change_id)

    def upsert(
        self,
        build_rows: Callable[[], DataFrame],
        keys: Sequence[str],
        change_id: str | None = None,
        scope: DataFrame | None = None,
    ) -> None:
        """Like ``append``, but also delete the stored rows that match ``scope`` on ``keys``.

        ``scope`` defaults to the new rows. Only partitions with deleted rows are rewritten.
        """
        if not self._begin(change_id):
            return
        if not self.exists():
            self._apply(build_rows(), [], change_id)
            return
        with cached(self._conform(build_rows())) as updates:
            scope = updates if scope is None else scope
            overwrite_partitions = self._folders_of(self.read_matching(scope, keys))
            retained_df = self._read_folders(overwrite_partitions).join(
                scope, list(keys), "left_anti"
            )
            self._apply(
                retained_df.unionByName(updates), overwrite_partitions, change_id
            )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their rows and ``updates``."""
        if not self._begin(change_id):
            return
        if not self.exists():
            self._apply(merge_fn(self._conform(updates)), [], change_id)
            return
        with cached(self._conform(updates)) as conformed_df:
            overwrite_partitions = self._folders_of(conformed_df)
            self._apply(
                merge_fn(
                    self._read_folders(overwrite_partitions).unionByName(conformed_df)
                ),
                overwrite_partitions,
                change_id,
            )

    def recover(self) -> None:
        """Finish publishing an interrupted change. Called at the start of every change."""
        pending_marker = self._marker("pending")
        if pending_marker.exists() and (marker_json := pending_marker.read_text()):
            overwrite_partitions, pending_change_id = json.loads(marker_json)
            overwrite_df, append_df = self._staged_rows(overwrite_partitions)
            missing_df = append_df.exceptAll(
                self._read_folders(self._folders_of(append_df))
            )
            self._publish(
                overwrite_df, missing_df, overwrite_partitions, pending_change_id
            )

    def _begin(self, change_id: str | None) -> bool:
        """Run recovery, then return whether this change still needs to be applied."""
        self.recover()
        return change_id is None or not self._marker(f"done-{change_id}").exists()

    def _apply(
        self, df: DataFrame, overwrite_partitions: list[str], change_id: str | None
    ) -> None:
        """Write ``df``, replacing the contents of ``overwrite_partitions`` and appending to other partitions."""
        if change_id is None and not self.exists():
            self.create_if_missing(df)
            return
        change_id = change_id or uuid.uuid4().hex
        self._store_layout()
        self._conform(df).write.mode("overwrite").parquet(f"{self.path}/_changes/rows")
        self._marker("pending").write_text(
            json.dumps([overwrite_partitions, change_id])
        )
        self._publish(
            *self._staged_rows(overwrite_partitions), overwrite_partitions, change_id
        )

    def _publish(
        self,
        overwrite_df: DataFrame,
        append_df: DataFrame,
        overwrite_partitions: list[str],
        change_id: str,
    ) -> None:
        if overwrite_partitions:
            self._replace_folders(overwrite_df)
            empty_writer = (
                self._no_rows()
                .drop(*self._levels)
                .write.format(self.file_format)
                .mode("overwrite")
            )
            for empty_partition in set(overwrite_partitions) - set(
                self._folders_of(overwrite_df)
            ):
                empty_writer.save(f"{self.path}/{empty_partition}")
        if not overwrite_partitions or not append_df.isEmpty():
            with_isolated_append(self._writer(append_df)).save(self.path)
        mark_write_complete(self.spark, self.path)
        self._marker("pending").rename(f"{self.path}/_changes/done-{change_id}")

    def _staged_rows(
        self, overwrite_partitions: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the staged rows into those in ``overwrite_partitions`` and those to append."""
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/_changes/rows"
        )
        is_overwrite = self._folder().isin(overwrite_partitions)
        return staged_df.where(is_overwrite), staged_df.where(~is_overwrite)

    def _marker(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_changes/{name}")

    @cached_property
    def _n_buckets(self) -> int:
        buckets_file = SharedPath(self.spark, f"{self.path}/_buckets")
        return int(buckets_file.exists() and buckets_file.read_text() or self.buckets)

    def _store_layout(self) -> None:
        buckets_file = SharedPath(self.spark, f"{self.path}/_buckets")
        n_buckets = self._n_buckets
        if not buckets_file.exists():
            buckets_file.write_text(str(n_buckets))

    @cached_property
    def _levels(self) -> dict[str, Column]:
        """Partition column names mapped to their expressions, in directory order."""
        partition_exprs = (
            {self.partition: F.col(self.partition)} if self.partition else {}
        )
        if self._n_buckets > 1 or not partition_exprs:
            partition_exprs["bucket"] = F.pmod(
                F.xxhash64("site_id"), F.lit(self._n_buckets)
            )
        return partition_exprs

    def _folder(self) -> Column:
        return F.concat_ws(
            "/",
            *(
                F.concat(F.lit(f"{name}="), expr.cast("string"))
                for name, expr in self._levels.items()
            ),
        )

    def _folders_of(self, df: DataFrame) -> list[str]:
        return [row[0] for row in df.select(self._folder()).distinct().collect()]

    def _read_folders(self, partitions: list[str]) -> DataFrame:
        paths = (f"{self.path}/{partition}" for partition in partitions)
        return self._scan(
            [path for path in paths if SharedPath(self.spark, path).exists()]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._no_rows()
        return self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.path
        ).select(self.columns)

    def _replace_folders(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer that emits one sorted file per small partition and several, in parallel, per large one."""
        rebalanced_df = (
            self._conform(df).withColumns(self._levels).hint("rebalance", *self._levels)
        )
        writer = rebalanced_df.sortWithinPartitions(*self._levels, *self.order).write
        return writer.format(self.file_format).partitionBy(*self._levels)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df``, filling missing columns with null."""
        return (
            self._no_rows()
            .unionByName(df, allowMissingColumns=True)
            .select(self.columns)
        )

    def _no_rows(self) -> DataFrame:
        return self.spark.sql(
            f"SELECT empty.* FROM (SELECT CAST(NULL AS STRUCT<{self.schema}>) AS empty) WHERE false"
        )
