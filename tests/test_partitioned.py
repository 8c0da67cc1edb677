"""Tests that appends and upserts are applied exactly once, even after failures."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rimecast.sources.partitioned import PartitionedTable
from rimecast.sources.tables import create_small_dataframe
from tests.support import to_sorted_rows

SCHEMA = "key string, total bigint, part int"


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "part", ["key"])


def rows(table, *values):
    return create_small_dataframe(table.spark, values, SCHEMA)


def add_up(both):
    return both.groupBy("key", "part").agg(F.sum("total").alias("total"))


def list_partition_files(table, partition):
    return set(Path(table.path, f"part={partition}").glob("*.parquet"))


def crash_after_first_partition(patch):
    """Patch the next write to publish only partition 1 and then crash."""

    def publish_partially(self, replacing, adding, replaced, change_id):
        self._replace_folders(replacing.where("part = 1"))
        self._writer(adding.where("part = 1")).mode("append").save(self.path)
        raise SimulatedCrash

    patch.setattr(PartitionedTable, "_publish", publish_partially)


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(table):
    assert to_sorted_rows(table.read()) == []
    table.merge(rows(table, ("a", 1, 1), ("b", 1, 2)), add_up, "first")
    original_files = list_partition_files(table, 2)
    for _ in range(2):
        table.merge(rows(table, ("a", 10, 1), ("c", 10, 1)), add_up, "second")
    table.merge(rows(table, ("a", 1, 1), ("b", 1, 2)), add_up, "first")
    assert to_sorted_rows(table.read()) == [("a", 11, 1), ("b", 1, 2), ("c", 10, 1)]
    assert list_partition_files(table, 2) == original_files


def test_interrupted_merge_recovers_without_double_counting(table, monkeypatch):
    table.overwrite(rows(table, ("a", 1, 1), ("b", 1, 2)))
    updates_df = rows(table, ("a", 10, 1), ("b", 10, 2))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_first_partition(patch)
        table.merge(updates_df, add_up, "batch")
    table.merge(updates_df, add_up, "batch")
    assert to_sorted_rows(table.read()) == [("a", 11, 1), ("b", 11, 2)]


def test_interrupted_append_recovers_without_duplicate_writes_or_rewrites(
    table, monkeypatch
):
    table.overwrite(rows(table, ("a", 1, 1)))
    original_files = list_partition_files(table, 1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_first_partition(patch)
        table.append(lambda: rows(table, ("b", 1, 1), ("c", 1, 2), ("c", 1, 2)))
    table.append(lambda: rows(table))
    assert to_sorted_rows(table.read()) == [
        ("a", 1, 1),
        ("b", 1, 1),
        ("c", 1, 2),
        ("c", 1, 2),
    ]
    assert original_files < list_partition_files(table, 1)


def test_overwrite_drops_old_partitions_even_in_dynamic_overwrite_mode(
    table, set_option
):
    set_option("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.overwrite(rows(table, ("a", 1, 1)))
    table.overwrite(rows(table, ("b", 1, 2)))
    assert to_sorted_rows(table.read()) == [("b", 1, 2)]


def test_append_ignores_stale_task_output_from_killed_process(table):
    table.overwrite(rows(table, ("a", 1, 1)))
    stale_dir = Path(table.path, "_temporary", "0", "task_0_0000_m_000000", "part=1")
    stale_dir.mkdir(parents=True)
    (stale_dir / "stale.parquet").write_bytes(
        list_partition_files(table, 1).pop().read_bytes()
    )
    table.append(lambda: rows(table, ("b", 1, 1)))
    assert to_sorted_rows(table.read()) == [("a", 1, 1), ("b", 1, 1)]


def test_recovered_upsert_appends_new_keys_and_can_empty_a_partition(
    table, monkeypatch
):
    table.overwrite(rows(table, ("a", 1, 1), ("b", 1, 1), ("c", 1, 2), ("d", 1, 3)))
    original_files = list_partition_files(table, 3)
    updates_df = rows(table, ("a", 2, 1), ("e", 2, 3))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_first_partition(patch)
        table.upsert(
            lambda: updates_df,
            ["key"],
            scope=updates_df.union(rows(table, ("c", None, 2))),
        )
    table.recover()
    assert to_sorted_rows(table.read()) == [
        ("a", 2, 1),
        ("b", 1, 1),
        ("d", 1, 3),
        ("e", 2, 3),
    ]
    assert original_files < list_partition_files(table, 3)


def test_reopened_table_keeps_original_bucket_count(spark, tmp_path):
    schema = "site_id bigint, total bigint, part int"
    original_table = PartitionedTable(
        spark, str(tmp_path), schema, "part", ["site_id"], buckets=4
    )
    original_table.overwrite(
        create_small_dataframe(
            spark, [(site_id, 0, 1) for site_id in range(20)], schema
        )
    )
    original_files = set(tmp_path.glob("part=1/bucket=*/*.parquet"))
    reopened_table = replace(original_table, buckets=1)
    reopened_table.upsert(
        lambda: create_small_dataframe(spark, [(7, 1, 1)], schema), ["site_id"]
    )
    assert to_sorted_rows(reopened_table.read()) == [
        (site_id, int(site_id == 7), 1) for site_id in range(20)
    ]
    assert (
        len(original_files),
        len(original_files & set(tmp_path.glob("part=1/bucket=*/*.parquet"))),
    ) == (4, 3)
