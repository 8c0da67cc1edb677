WITH latest AS (
    SELECT site_id, sensor, count(*) AS n_readings, timezone('UTC', max(ts)) AS last_ts,
        last(reading ORDER BY ts, reading) AS last_reading
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(reading)
    GROUP BY ALL
)
SELECT *,
    sensor IN ('temperature', 'humidity') AND last_ts + INTERVAL 2 HOURS < max(last_ts) OVER (PARTITION BY site_id)
        AS silent
FROM latest
