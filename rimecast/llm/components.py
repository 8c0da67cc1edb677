"""Connected components: in-memory union-find for small graphs and a distributed algorithm for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimecast.llm.frames import stage_to_parquet


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place. ``roots`` maps each node to the smallest node in its tree."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the edges (a, b). The root is the component's smallest node.

    In each iteration, every node picks its smallest neighbour as its parent. Parent edges are redirected to the
    grandparent and all other edges to their endpoints' parents, until only star graphs remain (Liu and Tarjan, 2019).
    Path lengths halve with each iteration, and the number of edges never grows.
    """
    edges = stage_to_parquet(
        _canonicalize_edges(edges.select("a", "b", F.lit(True).alias("moved")))
    )
    while not edges.where("moved").isEmpty():
        parents = stage_to_parquet(edges.groupBy("a").agg(F.min("b").alias("parent")))
        edges_with_parents = edges.join(parents.toDF("a", "above_a"), "a").join(
            parents.toDF("b", "above_b"), "b", "left"
        )
        is_parent_edge = F.col("b") == F.col("above_a")
        updated_edges = edges_with_parents.select(
            F.when(is_parent_edge, F.col("a")).otherwise(F.col("above_a")).alias("a"),
            F.coalesce("above_b", "b").alias("b"),
            (~is_parent_edge | F.col("above_b").isNotNull()).alias("moved"),
        )
        edges = stage_to_parquet(_canonicalize_edges(updated_edges))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller endpoint, and deduplicate."""
    endpoints = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return edges.where("a != b").groupBy(*endpoints).agg(F.max("moved").alias("moved"))
