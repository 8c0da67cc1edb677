WITH placed AS (
    SELECT site_id, sensor, ts, reading, unnest([30, 180]) AS step_minutes,
        timezone('UTC', timezone(tz, (min(local_day) OVER (PARTITION BY site_id, sensor))::TIMESTAMP)) AS origin
    FROM usable_readings
    WHERE sensor IN ('temperature', 'humidity')
),
means AS (
    SELECT site_id, sensor, step_minutes, time_bucket(to_minutes(step_minutes), ts, origin) AS interval_ts,
        count(*) AS n, avg(reading) AS mean
    FROM placed
    GROUP BY ALL
),
grid AS (
    SELECT site_id, sensor, step_minutes,
        unnest(generate_series(min(interval_ts), max(interval_ts), to_minutes(step_minutes))) AS interval_ts
    FROM means
    GROUP BY site_id, sensor, step_minutes
)
SELECT site_id, sensor, step_minutes, interval_ts, coalesce(n, 0) AS n_readings,
    coalesce(mean, lag(mean, 1) OVER series, lag(mean, 2) OVER series) AS interval_value,
    n IS NULL AND interval_value IS NOT NULL AS filled
FROM grid LEFT JOIN means USING (site_id, sensor, step_minutes, interval_ts)
WINDOW series AS (PARTITION BY site_id, sensor, step_minutes ORDER BY interval_ts)
