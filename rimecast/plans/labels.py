"""Labels derived from calendar rules and from the owner-operated freezing switch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimecast.functions.labels import cutoff_label, season_label
from rimecast.keys import SITE_DAY_KEY
from rimecast.operators.switches import compute_end_of_day_states
from rimecast.plans.history import stored_readings
from rimecast.settings import DEFAULTS, Settings
from rimecast.sources.tables import read_tables


def season_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each local day on which a site has a reading, using the yearly season and the fixed cutoff dates."""
    day = F.col("local_day")
    site_days = stored_readings(spark, data_dir).select(*SITE_DAY_KEY).distinct()
    return site_days.withColumns(
        {
            "season_label": season_label(day, settings),
            "cutoff_label": cutoff_label(day, settings),
        }
    )


def switch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's freezing switch state at the end of each day and at the end of the next day."""
    return compute_end_of_day_states(
        *read_tables(spark, data_dir, "readings", "sites"), "freezing"
    )


def label_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the daily fraction of sites whose next-day switch state matches each calendar label."""
    day = F.col("local_day")
    count_columns = ["n_sites", "n_on", "n_turned_on", "n_turned_off"]
    daily_counts = (
        switch_labels(spark, data_dir)
        .groupBy(day)
        .agg(
            F.count("*").alias("n_sites"),
            F.sum("switch_tomorrow").alias("n_on"),
            F.expr("count_if(switch_tomorrow > switch_today) AS n_turned_on"),
            F.expr("count_if(switch_tomorrow < switch_today) AS n_turned_off"),
        )
        .withColumns(
            {
                "cutoff_label": cutoff_label(day, settings),
                "season_label": season_label(day, settings),
            }
        )
    )
    agreement_exprs = [
        f"if({rule}_label = 1, n_on, n_sites - n_on) / n_sites AS {rule}_agreement"
        for rule in ("cutoff", "season")
    ]
    return daily_counts.selectExpr(
        "local_day", "cutoff_label", "season_label", *count_columns, *agreement_exprs
    )
