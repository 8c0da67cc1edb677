"""Test that the task count of a training pass depends on cluster parallelism, not input partitioning."""

import pytest

from rimecast.ml.candidates import tree_tasks
from rimecast.ml.examples import Examples


@pytest.mark.parametrize(
    ("n_rows", "cores", "n_tasks"),
    [(900, 12, 1), (16_000, 12, 4), (1_600_000, 12, 12), (9_600_000, 12, 48)],
)
def test_tree_training_minimizes_task_waves_within_memory_limit(n_rows, cores, n_tasks):
    assert tree_tasks(n_rows, cores) == n_tasks


def test_overpartitioned_input_is_reduced_to_two_partitions_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    input_df = spark.range(1000, numPartitions=5 * cores).selectExpr(
        "id AS site_id",
        "date '2025-01-01' AS local_day",
        "id % 2 AS target",
        "double(id) AS x",
    )
    examples_df = Examples.of(input_df, ["x"], label="target").rows
    assert (examples_df.count(), examples_df.rdd.getNumPartitions()) == (
        1000,
        2 * cores,
    )
