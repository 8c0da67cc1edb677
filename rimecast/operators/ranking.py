"""Selection of the top-ranked row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    with_ties: bool = False,
) -> DataFrame:
    """Return the top row per key by ``order_by`` (descending, nulls last), including ties if ``with_ties`` is set.

    Spark also applies the rank limit before the shuffle, so each task shuffles only its own top row for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(F.desc_nulls_last(column) for column in order_by)
    )
    rank = F.rank() if with_ties else F.row_number()
    return df.withColumn("place", rank.over(window)).where("place = 1").drop("place")
