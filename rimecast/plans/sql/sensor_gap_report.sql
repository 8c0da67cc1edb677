WITH gaps AS (
    SELECT site_id, sensor, hour_ts + INTERVAL 1 HOUR AS gap_start, lead(hour_ts) OVER series AS gap_end,
        hourly_value AS value_before, lead(hourly_value) OVER series AS value_after
    FROM hourly_resample
    WHERE n_readings > 0
    WINDOW series AS (PARTITION BY site_id, sensor ORDER BY hour_ts)
)
SELECT site_id, sensor, gap_start, gap_end, date_sub('hour', gap_start, gap_end) AS n_hours, n_hours - 2 AS n_unfilled,
    value_before, value_after
FROM gaps
WHERE n_hours > 2
