"""Deleting runs of lines that occurred earlier in the corpus, by winnowing. Only built-in functions are used.

The smallest line hash in every window of ``min_run`` lines is a fingerprint, so two copies of a run of that length are
certain to share one at the same place (Schleimer, Wilkerson and Aiken, 2003). Positions that share a fingerprint are
extended to the left and to the right, and each extension is joined to its earliest equal. That finds the same runs as
comparing every two positions would, while a line that a third of the corpus holds costs one row for each occurrence.
Shorter runs are winnowed with a window of one line, so each of them is found, measured as a whole and counted.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimecast.llm.frames import document_key, key_by_document, stage_to_parquet
from rimecast.operators.lookup import sort_merge_join

MIN_RUN, MIN_BYTES, MIN_COUNT = 3, 32, 10
# A lone word reaches any fixed count by chance as a corpus grows, so it is boilerplate from once in so many lines.
LINES_PER_LONE_WORD = 1000


def delete_repeated_runs(
    docs: DataFrame,
    min_run: int = MIN_RUN,
    min_bytes: int | None = MIN_BYTES,
    min_count: int | None = MIN_COUNT,
) -> DataFrame:
    """For every row of ``docs``: doc_id, the remaining text, n_lines and the numbers of its ``deleted_lines``, from 0.

    A run of one or more lines goes if the same lines also start at an earlier place, and it is no chance match: it has
    ``min_run`` lines, or its lines add up to ``min_bytes``, or it occurs ``min_count`` times in the corpus. To go by
    its count, a lone word must also make up one in ``LINES_PER_LONE_WORD`` lines. None switches a criterion off.

    Places are ordered by doc_id, with nulls first, then by a hash of the text and by line. So the first occurrence of
    any line stays, and fully equal rows get equal results, though each of them counts.

    Lines end at a line feed and are compared by 64-bit hashes of their bytes. Blank lines are skipped in comparisons,
    and go only from inside a deleted run. A null text stays null and has no lines; an empty one has one. Bytes that
    are not valid UTF-8 count as replacement characters, and become such in a text that loses lines.
    """
    return _deduplicate_lines(docs, min_run, min_bytes, min_count).select(
        "row.doc_id", "text", "n_lines", "deleted_lines"
    )


def without_repeated_runs(
    docs: DataFrame,
    min_run: int = MIN_RUN,
    min_bytes: int | None = MIN_BYTES,
    min_count: int | None = MIN_COUNT,
) -> DataFrame:
    """``docs`` with the texts of ``delete_repeated_runs``, less the documents that those deletions leave blank."""
    stays = (F.size("deleted_lines") == 0) | _is_non_blank(F.col("text"))
    remaining = _deduplicate_lines(docs, min_run, min_bytes, min_count).where(stays)
    return remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _deduplicate_lines(
    docs: DataFrame, min_run: int, min_bytes: int | None, min_count: int | None
) -> DataFrame:
    if min_run < 1:
        raise ValueError("min_run must be at least one line")
    deletions = _find_duplicate_lines(
        stage_to_parquet(_fingerprint_lines(docs, min_run)),
        min_run,
        min_bytes,
        min_count,
    )
    # Lists of line numbers compress tenfold, so the size of their files says too little to allow a broadcast.
    split = sort_merge_join(key_by_document(docs), deletions, ["doc"], "left").select(
        "row",
        F.split("row.text", "\n").alias("lines"),
        F.coalesce("deleted_lines", F.array()).alias("deleted_lines"),
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "deleted_lines")
    remainder = F.array_join(
        F.transform(kept, lambda number: F.get("lines", number)), "\n"
    )
    return split.select(
        "row",
        F.when(F.size("deleted_lines") > 0, remainder)
        .otherwise(F.col("row.text"))
        .alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        "deleted_lines",
    )


def _is_non_blank(text: Column) -> Column:
    return text.rlike(r"\S")


def _fingerprint_lines(docs: DataFrame, min_run: int) -> DataFrame:
    """A row for each line, with the hashes, numbers and sizes of the ``min_run - 1`` lines on either side of it."""

    def describe(line: Column, number: Column) -> Column:
        facts = F.struct(
            F.xxhash64(line).alias("hash"),
            number.alias("number"),
            F.octet_length(line).alias("size"),
            (~line.rlike(r"\S\s+\S")).alias("is_word"),
        )
        return F.when(_is_non_blank(line), facts)

    def surround(_: Column, place: Column) -> Column:
        return F.array(
            *(F.get("lines", place + step) for step in range(1 - min_run, min_run))
        )

    centre = min_run - 1
    return (
        docs.select(
            document_key(),
            F.array_compact(F.transform(F.split("text", "\n"), describe)).alias(
                "lines"
            ),
        )
        .select("doc", F.explode(F.transform("lines", surround)).alias("near"))
        .select(
            "doc",
            F.col("near")[centre]["hash"].alias("fingerprint"),
            F.col("near")[centre]["is_word"].alias("is_word"),
            F.col("near.hash").alias("hashes"),
            F.col("near.number").alias("numbers"),
            F.col("near.size").alias("sizes"),
        )
    )


def _find_duplicate_lines(
    fingerprints: DataFrame, min_run: int, min_bytes: int | None, min_count: int | None
) -> DataFrame:
    """The lines to delete from each document. Overlapping extensions add up to the maximal runs."""
    hashes = F.col("hashes")
    numbers = F.col("numbers")
    sizes = F.col("sizes")
    centre = min_run - 1
    word_count = (
        None
        if min_count is None
        else max(min_count, math.ceil(fingerprints.count() / LINES_PER_LONE_WORD))
    )

    def occurrences_needed(places: range) -> Column:
        """From how many occurrences a run goes. Null if it never does, or if another of its lines finds it."""
        if len(places) == min_run:
            return F.when(
                reduce(
                    and_, (F.col("fingerprint") <= hashes[place] for place in places)
                ),
                2,
            )
        is_passage = reduce(add, (sizes[place] for place in places)) >= F.lit(min_bytes)
        return (
            F.when(is_passage, 2)
            .when(F.col("is_word") & F.lit(len(places) == 1), word_count)
            .otherwise(min_count)
        )

    def extension(first: int, last: int) -> Column:
        places = range(first, last + 1)
        content = F.xxhash64(F.lit(first), *(hashes[place] for place in places)).alias(
            "content"
        )
        needed = occurrences_needed(places).cast("long").alias("needed")
        return F.struct(
            content, needed, numbers[first].alias("first"), numbers[last].alias("last")
        )

    shared = stage_to_parquet(
        fingerprints.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    extensions = [extension(first, first + centre) for first in range(min_run)]
    extensions += [extension(centre, last) for last in range(centre, 2 * centre)]
    runs = stage_to_parquet(
        fingerprints.join(shared, "fingerprint", "left_semi")
        .select("doc", "fingerprint", F.inline(F.array(*extensions)))
        .dropna(subset=["needed", "first", "last"])
    )
    place = F.struct("doc", "first")
    same_run = ["content", "fingerprint"]
    counted = runs.groupBy(*same_run, "needed").agg(
        F.min(place).alias("origin"), F.count("*").alias("n")
    )
    origins = counted.where("n >= needed").select(*same_run, "origin")
    return stage_to_parquet(
        runs.join(stage_to_parquet(origins), same_run)
        .where(place > F.col("origin"))
        .select("doc", F.explode(F.sequence("first", "last")).alias("line"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("line")).alias("deleted_lines"))
    )
