WITH means AS (
    SELECT site_id, sensor, ts - (wall - date_trunc('hour', wall)) AS hour_ts, count(*) AS n, avg(reading) AS mean
    FROM usable_readings
    WHERE sensor IN ('temperature', 'humidity')
    GROUP BY ALL
),
grid AS (
    SELECT site_id, sensor, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM means
    GROUP BY site_id, sensor
)
SELECT site_id, sensor, hour_ts, coalesce(n, 0) AS n_readings,
    coalesce(mean, lag(mean, 1) OVER series, lag(mean, 2) OVER series) AS hourly_value,
    n IS NULL AND hourly_value IS NOT NULL AS filled
FROM grid LEFT JOIN means USING (site_id, sensor, hour_ts)
WINDOW series AS (PARTITION BY site_id, sensor ORDER BY hour_ts)
