from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rimecast.llm import sharding
from rimecast.llm.frames import stage_to_parquet
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted,
    sort_rows,
    make_dataframe,
)
from tests.support import get_physical_plan

SCHEMA = "doc_id bigint, text string, source string, size double"


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 1), (2, 5), (3, 4), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(n_axes, bits):
    cells = np.indices([1 << bits] * n_axes).reshape(n_axes, -1)
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_range_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    rows = [
        (32 * a + b, "text", f"source{a:02}", 1.5**b)
        for a in range(32)
        for b in range(32)
    ]
    stored = sharding.write_shards(
        make_dataframe(spark, rows, SCHEMA), str(tmp_path), ["source", "size"]
    )
    assert collect_sorted(stored, "doc_id", "text", "source", "size") == sort_rows(rows)
    ranges = {"source": ("source09", "source12"), "size": (0, 3)}
    shard_counts = [
        len(sharding.find_matching_shards(spark, str(tmp_path), {column: bounds}))
        for column, bounds in ranges.items()
    ]
    assert (
        shard_counts == [4, 4]
        and len(sharding.find_matching_shards(spark, str(tmp_path), ranges)) == 1
    )
    assert sharding.read_shards(spark, str(tmp_path), ranges).count() == 4 * 3


def test_shards_are_balanced_and_deterministic_with_skew_and_edge_cases(spark):
    rows = [
        (*row, None, size)
        for row in EDGE_CASE_DOCUMENTS
        for size in (None, float("nan"))
    ]
    rows += [(doc_id, "copy", "hot", 4.0) for doc_id in range(200)] + [
        (200, "long " * 500_000, "", float("inf"))
    ]
    first, second = (
        collect_sorted(
            sharding.assign_shards(docs, ["source", "size"], 7),
            "shard",
            "slot",
            "doc_id",
            "a.b",
        )
        for docs in (
            make_dataframe(spark, rows, SCHEMA),
            make_dataframe(spark, rows[::-1], SCHEMA).repartition(5),
        )
    )
    shard_sizes = Counter(row[0] for row in first)
    assert first == second and len(first) == len(rows)
    assert (
        sorted(shard_sizes) == list(range(7))
        and max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    )
    assert {row[:2] for row in first} == {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }


def test_partitions_are_balanced_by_bytes_when_long_documents_are_clustered(spark):
    sizes = [5000 if doc_id % 16 == 0 else doc_id % 50 for doc_id in range(1600)]
    rows = [
        (doc_id, "x" * size, "one", float(size)) for doc_id, size in enumerate(sizes)
    ]
    assigned = sharding.assign_shards(
        stage_to_parquet(make_dataframe(spark, rows, SCHEMA)), ["size"], n_shards=1
    )
    assert get_physical_plan(assigned).count("Exchange") == 1
    by_partition = assigned.select(
        F.spark_partition_id().alias("task"), "size", "slot"
    ).groupBy("task")
    partition_stats = by_partition.agg(
        F.sum("size"), F.max("slot") - F.min("slot") + 1 == F.count("*")
    ).collect()
    assert len(partition_stats) == 8 and all(
        n_bytes < sum(sizes) / 5 and is_contiguous
        for _, n_bytes, is_contiguous in partition_stats
    )


def test_empty_input(spark, tmp_path):
    assert (
        collect_sorted(
            sharding.write_shards(
                make_dataframe(spark, [], SCHEMA), str(tmp_path), ["source"]
            ),
            "shard",
            "slot",
        )
        == []
    )
