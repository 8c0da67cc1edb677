import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rimecast.llm import simhash
from rimecast.llm.components import find_connected_components
from rimecast.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    ascii_words,
    collect_sorted,
    sort_rows,
    random_text,
    make_dataframe,
)


def reference_fingerprint(text):
    words = ascii_words(text)
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int(((hashes >> bit) & 1).sum()) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a in set(fingerprints)
            for b in set(fingerprints)
            if (a ^ b).bit_count() <= 4
        ],
    )
    doc_fingerprints = [(doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints)]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def make_near_duplicates():
    words, rows = random_text(1, 400).split(), []
    for doc_id in range(60, 0, -1):
        words[doc_id * 6] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows + [
        (100 + i, random_text(2, 30).swapcase() if i else random_text(2, 30))
        for i in range(40)
    ]


def test_grouping_and_deduplication_match_reference(spark):
    rows = make_near_duplicates() + EDGE_CASE_DOCUMENTS
    docs = make_dataframe(spark, rows)
    expected = reference_groups(rows)
    actual = collect_sorted(simhash.find_near_duplicate_groups(docs, tile_size=4))
    assert sort_rows(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual
    ) == sort_rows(expected)

    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    representatives = {
        row for row, (doc_id, _, group_id) in zip(rows, expected) if doc_id == group_id
    }
    assert collect_sorted(deduplicated, "doc_id", "text") == sort_rows(representatives)


def test_fingerprint_covers_entire_long_document():
    text = random_text(3, 300_000)
    assert int(
        simhash.compute_fingerprints(pa.array([text]), 4).view(np.uint64)[0]
    ) == reference_fingerprint(text)


@pytest.mark.parametrize("n_parts", [1, 2, 4, 8])
def test_hamming_radius_components_match_reference_at_any_tile_granularity(
    spark, n_parts
):
    rng = random.Random(4)
    seeds = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    fingerprints = list(
        {
            seed ^ sum(1 << bit for bit in rng.sample(range(64), n))
            for seed in seeds
            for n in (0, 3, 4, 5)
        }
    )
    signed_fingerprints = create_small_dataframe(
        spark,
        zip(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
        "fingerprint bigint",
    )
    actual_edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_sorted(
            simhash.link_similar_fingerprints(signed_fingerprints, 4, 20, n_parts)
        )
    ]
    reference_edges = [
        (a, b) for a in fingerprints for b in fingerprints if (a ^ b).bit_count() <= 4
    ]
    assert reference_connected_components(
        fingerprints, actual_edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = (
        [(node, node + 1) for node in range(20)]
        + [(500, leaf) for leaf in range(100, 200)]
        + [(-1, -1)]
    )
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_sorted(
        find_connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        )
    ) == sort_rows(expected)


def test_empty_input(spark):
    assert collect_sorted(simhash.drop_near_duplicates(make_dataframe(spark, []))) == []
