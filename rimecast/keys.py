"""Key columns shared across the library."""

SITE_KEY = ("site_id",)
SITE_DAY_KEY = ("site_id", "local_day")
SITE_HOUR_KEY = ("site_id", "hour_ts")
SERIES_KEY = ("site_id", "sensor")
SERIES_DAY_KEY = ("site_id", "sensor", "local_day")
SERIES_TIMESTAMP_KEY = ("ts", "site_id", "sensor")

# A run produces a prediction for one site and target date. Each request it makes is called a pull.
RUN_KEY = ("site_id", "run_date")
SITE_TARGET_KEY = ("site_id", "target_date")
# Sort key for pulls: higher values are more recent.
PULL_ORDER = ("fetched_at", "pull_id")
