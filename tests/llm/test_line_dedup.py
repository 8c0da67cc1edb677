import random
import re
from collections import Counter

import pytest

from rimecast.llm import line_dedup
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    ascii_words,
    collect_sorted,
    sort_rows,
    make_dataframe,
)
from tests.support import get_physical_plan


def reference_line_runs(text, min_run):
    lines = text.split("\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    for start in range(len(nonblank_indices)):
        for size in range(1, min(min_run, len(nonblank_indices) - start) + 1):
            yield tuple(
                lines[index] for index in nonblank_indices[start : start + size]
            ), nonblank_indices[start], nonblank_indices[start + size - 1]


def reference_dedup(rows, min_run=3, min_bytes=32, min_count=10):
    seen = set()
    counts = Counter(
        run for _, text in rows for run, _, _ in reference_line_runs(text, min_run)
    )
    n_lines = sum(count for run, count in counts.items() if len(run) == 1)
    for doc_id, text in sorted(rows):
        lines, deleted_indices = text.split("\n"), set()
        for run, first, last in reference_line_runs(text, min_run):
            is_long = min_bytes and len("".join(run).encode()) >= min_bytes
            is_rare_single_word = (
                len(ascii_words(" ".join(run))) == 1 and counts[run] * 1000 < n_lines
            )
            is_frequent = (
                min_count and counts[run] >= min_count and not is_rare_single_word
            )
            if run in seen and (len(run) == min_run or is_long or is_frequent):
                deleted_indices.update(range(first, last + 1))
            seen.add(run)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in deleted_indices
        ]
        yield doc_id, "\n".join(remaining_lines), len(lines), sorted(deleted_indices)


@pytest.mark.parametrize(
    "min_run, min_bytes, min_count",
    [(3, 200, None), (1, None, None), (4, None, None), (4, 3, None), (3, 201, 75)],
)
def test_deduplication_matches_reference(spark, min_run, min_bytes, min_count):
    rng = random.Random(min_run)
    lines = ["a", "b", "c", "c\r", "d", "", "  ", "é" * 100]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 14))))
        for doc_id in range(80)
    ]
    actual = line_dedup.delete_repeated_runs(
        make_dataframe(spark, rows), min_run, min_bytes, min_count
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(actual))
    assert collect_sorted(actual) == sort_rows(
        reference_dedup(rows, min_run, min_bytes, min_count)
    )


@pytest.mark.parametrize(
    "run, copies, goes",
    [
        (f"{'a' * 199}\n{'b' * 199}", 2, True),
        (f"{'a' * 16}\n\n{'é' * 8}", 2, True),
        ("a" * 32, 2, True),
        ("Read more", 10, True),
        ("Home\nMenu", 10, True),
        ("Home", 30, True),
        ("Yes.\nNo.", 2, False),
        ("Thank you.", 9, False),
        ("Yes.", 15, False),
    ],
    ids=lambda value: str(value)[:20],
)
def test_removes_short_duplicates_and_boilerplate_but_keeps_coincidental_matches(
    spark, run, copies, goes
):
    # All text is synthetic.
    rows = [
        (doc_id, f"start {doc_id}\n{run}\nend {doc_id}") for doc_id in range(copies)
    ]
    filler_doc = (100, "\n".join(map(str, range(20_000))))
    expected = [
        (doc_id, text.replace(f"{run}\n", "") if goes and doc_id else text)
        for doc_id, text in rows
    ]
    deduplicated = line_dedup.without_repeated_runs(
        make_dataframe(spark, [*rows, filler_doc])
    )
    assert collect_sorted(deduplicated, "doc_id", "text") == sort_rows(
        [*expected, filler_doc]
    )


def test_keeps_edge_case_rows_and_drops_fully_duplicated_documents(spark):
    long_text = "\n".join(map(str, range(60_000)))
    docs = make_dataframe(
        spark,
        [
            (1, long_text),
            (2, f"{long_text}\nown line"),
            (3, "7\n8\n\n9"),
            (4, "x\n" * 5000),
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    deduplicated = line_dedup.without_repeated_runs(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "text") == sort_rows(
        [(1, long_text), (2, "own line"), (4, "x\n"), *EDGE_CASE_DOCUMENTS]
    )


def test_empty_input(spark):
    assert (
        collect_sorted(line_dedup.delete_repeated_runs(make_dataframe(spark, []))) == []
    )
