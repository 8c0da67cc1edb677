"""Daily statistics of the aligned hours, date gap filling, and moving averages over calendar days."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimecast.keys import SITE_KEY, SITE_DAY_KEY

# Maps each hourly measure to the column prefix of its daily statistics.
PREFIXES = {
    "temp_ext": "external_temp",
    "temp_int": "internal_temp",
    "temp_forecast": "forecast_temp",
    "humid_ext": "external_humid",
    "humid_int": "internal_humid",
    "humid_forecast": "forecast_humid",
    "sunshine_duration": "external_sunshine",
    "sunshine_duration_forecast": "forecast_sunshine",
    "temp_diff_int_ext": "computed_temp_diff_int_ext",
    "humid_diff_int_ext": "computed_humid_diff_int_ext",
}
# Prefixes that also get a delta column: the daily maximum minus the daily minimum.
RANGE_PREFIXES = ("internal_temp", "internal_humid", "external_temp", "external_humid")

# SQL templates that roll a measure's hourly aggregates up into each daily statistic.
_ROLLUP_TEMPLATES = {
    "mean": "try_divide(sum({0}_sum), sum({0}_count))",
    "min": "min({0}_min)",
    "max": "max({0}_max)",
    "sum": "coalesce(sum({0}_sum), 0D)",
}
_AGGREGATES = {
    f"{prefix}_{statistic}": _ROLLUP_TEMPLATES[statistic].format(measure)
    for measure, prefix in PREFIXES.items()
    for statistic in (
        ("sum", "mean", "max")
        if prefix.endswith("sunshine")
        else ("mean", "min", "max")
    )
}

STATISTICS = (*_AGGREGATES, *(f"{prefix}_delta" for prefix in RANGE_PREFIXES))
# Statistics that are 0 rather than null on a day with no hourly data.
SUM_COLUMNS = tuple(name for name in STATISTICS if name.endswith("_sum"))


def summarise_days(
    hourly_aggregates: DataFrame, group_keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Compute ``n_hours`` and the ``STATISTICS`` for every local day that has aligned hours."""
    days = hourly_aggregates.groupBy(*group_keys, "local_day").agg(
        F.sum("n_rows").alias("n_hours"),
        *(F.expr(f"{expr} AS {name}") for name, expr in _AGGREGATES.items()),
    )
    return days.selectExpr(
        "*",
        *(
            f"{prefix}_max - {prefix}_min AS {prefix}_delta"
            for prefix in RANGE_PREFIXES
        ),
    )


def fill_missing_days(days: DataFrame, zeros: Collection[str]) -> DataFrame:
    """Add rows for missing days within each site's date range, with 0 in the ``zeros`` columns and null elsewhere."""
    next_day = F.lead("local_day").over(
        Window.partitionBy("site_id").orderBy("local_day")
    )
    with_gaps = days.withColumn(
        "n_missing", F.coalesce(F.datediff(next_day, "local_day") - 1, F.lit(0))
    )
    value_cols = [name for name in days.columns if name not in SITE_DAY_KEY]
    return with_gaps.withColumn(
        "later", F.explode(F.sequence(F.lit(0), "n_missing"))
    ).selectExpr(
        "site_id",
        "date_add(local_day, later) AS local_day",
        *(
            f"if(later = 0, {name}, {0 if name in zeros else 'NULL'}) AS {name}"
            for name in value_cols
        ),
    )


def moving_average_name(column: str, window_size: int) -> str:
    """Return the name of a column's moving average."""
    return f"{column}_MA{window_size}"


def add_moving_averages(
    days: DataFrame,
    columns: Sequence[str],
    window_sizes: Sequence[int],
    group_keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Add trailing moving averages over calendar days, including the current day and ignoring nulls and missing days.

    For ``SUM_COLUMNS``, a missing day counts as 0 instead, provided it comes after the first day of its series.
    """
    window_spec = f"PARTITION BY {', '.join(group_keys)} ORDER BY day_number"
    elapsed_days = f"day_number - min(day_number) OVER ({window_spec}) + 1"

    def build_average_expr(column: str, window_size: int) -> str:
        over_clause = f"OVER ({window_spec} RANGE {window_size - 1} PRECEDING)"
        if column in SUM_COLUMNS:
            return f"sum({column}) {over_clause} / least({window_size}, {elapsed_days})"
        return f"avg({column}) {over_clause}"

    averages = [
        f"{build_average_expr(name, size)} AS {moving_average_name(name, size)}"
        for name in columns
        for size in window_sizes
    ]
    return days.withColumn("day_number", F.unix_date("local_day")).selectExpr(
        "* EXCEPT (day_number)", *averages
    )
