"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimecast.sources.tables import create_small_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "count",
    "key",
    "lines",
    "spans",
    "fingerprint",
    "score",
    "shard",
    "block",
    "lists",
    "a.b",
]


def random_text(seed: int, n_words: int, alphabet: str = "abcdeéfgßH") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "É"),
    (9005, "Two\x0bWORDS\x00   \U0001f600"),
    (None, random_text(901, 70)),
    (None, random_text(902, 70)),
    (None, None),
    (9006, random_text(903, 70)),
    (9006, random_text(903, 70)),
    (9006, random_text(904, 70)),
    (-7, random_text(905, 70)),
]


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that test for name collisions."""
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )


def ascii_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    table = df.toArrow()
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )
