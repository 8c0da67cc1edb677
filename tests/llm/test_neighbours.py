import math

import numpy as np

from rimecast.llm import centroids, neighbours
from tests.llm.corpora import collect_sorted, sort_rows, make_dataframe
from tests.support import get_physical_plan

SCHEMA = "vec_id bigint, embedding array<float>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 3,
    [1.0, None, 1.0],
    [1.0, math.nan, 1.0],
    [math.inf, 1.0, 1.0],
    [9.0] * 4,
]


def reference_search(rows, query_ids, k=20):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float64)
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[ids == query_id][0], axis=1)[:, -1]
        ranked = sorted(
            {
                (-score, vec_id)
                for score, vec_id in zip(scores.tolist(), ids.tolist())
                if vec_id != query_id
            }
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def recall(actual, expected):
    """Return the fraction of exact neighbours that were retrieved with an identical score."""
    actual, expected = (
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_recall_with_unequal_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] + 0.5 * rng.normal(
        size=(3000, 16)
    )
    points = (points * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors = make_dataframe(spark, rows, SCHEMA)
    index = neighbours.build_index(
        vectors, neighbours.IndexSettings(sample_size=1000, page_size=100)
    )
    queries = vectors.where("vec_id % 20 = 0")
    expected = sort_rows(reference_search(rows, range(0, 3000, 20)))

    postings = [lists for (lists,) in collect_sorted(index.vectors, "lists")]
    assert len(postings) == 3000 and {len(lists) for lists in postings} == {1, 2, 3, 4}
    assert recall(collect_sorted(neighbours.search(index, queries)), expected) >= 0.95
    assert collect_sorted(neighbours.search(index, queries, ratio=math.inf)) == expected
    low_ratio_results = collect_sorted(neighbours.search(index, queries, ratio=1))
    assert (
        len(low_ratio_results) == len(expected)
        and recall(low_ratio_results, expected) < 1
    )


def test_duplicate_vectors_are_pruned_before_shuffle(spark):
    duplicates = [(vec_id, [1.0, 2.0]) for vec_id in [*range(500), 0, 0, 1]]
    pruned = neighbours.prune_duplicate_vectors(
        make_dataframe(spark, [*duplicates, (700, [2.0, 1.0])], SCHEMA), k=2
    )
    assert "Partial" in get_physical_plan(pruned).split("Exchange hashpartitioning")[-1]
    assert collect_sorted(pruned, "vec_id") == [(0,), (1,), (2,), (700,)]


def test_graph_search_reaches_outlier_centroids():
    points = np.random.default_rng(2).normal(size=(1000, 64))
    points[50:] /= 4
    selected = centroids.search_graph(
        points[:50], points, centroids.build_neighbour_graph(points), ratio=1, beam=4
    )
    assert selected.diagonal().mean() >= 0.98 and (selected.sum(axis=1) == 4).all()


def test_search_handles_invalid_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0, 0]),
        (2, [-1.0, 0, 0]),
        (3, [0, 2.0, 0]),
        (4, [0, 0, 1.0]),
        (4, [0, 0, 1.0]),
    ]
    vectors = make_dataframe(
        spark,
        [*valid_rows, *enumerate(INVALID_EMBEDDINGS, 10), (None, [5.0] * 3)],
        SCHEMA,
    )
    actual = neighbours.search(neighbours.build_index(vectors), vectors)
    assert sorted(collect_sorted(actual)) == sorted(
        reference_search(valid_rows, [1, 2, 3, 4])
    )


def test_empty_input(spark):
    vectors = make_dataframe(spark, [], SCHEMA)
    assert (
        collect_sorted(neighbours.search(neighbours.build_index(vectors), vectors))
        == []
    )
