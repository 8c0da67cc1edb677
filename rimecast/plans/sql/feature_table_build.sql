WITH averaged AS (
    SELECT * EXCLUDE (n_hours),
        (local_day <= DATE '2025-04-01' OR local_day >= DATE '2025-10-26')::BIGINT AS freezing_on_tomorrow,
        avg(COLUMNS('(external|internal|computed)_.*')) OVER (calendar ROWS 2 PRECEDING) AS "\0_MA3",
        avg(COLUMNS('(external|internal|computed)_.*')) OVER (calendar ROWS 4 PRECEDING) AS "\0_MA5",
        avg(COLUMNS('(external|internal|computed)_.*')) OVER (calendar ROWS 6 PRECEDING) AS "\0_MA7"
    FROM daily_statistics
    WINDOW calendar AS (PARTITION BY site_id ORDER BY local_day)
)
SELECT * FROM averaged WHERE internal_temp_mean IS NOT NULL
