WITH instants AS (
    SELECT site_id, tz, local_day, epoch_us(ts) AS since, bool_or(reading != 0) AS is_on
    FROM usable_readings
    WHERE sensor = 'boiler'
    GROUP BY ALL
),
spans AS (
    SELECT *, lead(since, 1, since) OVER site AS until, is_on AND NOT lag(is_on) OVER site AS is_start
    FROM instants
    WINDOW site AS (PARTITION BY site_id ORDER BY since)
),
calendar AS (
    SELECT site_id, tz, unnest(generate_series(min(local_day), max(local_day), INTERVAL 1 DAY)) AS midnight
    FROM instants
    GROUP BY site_id, tz
),
days AS (
    SELECT site_id, midnight::DATE AS local_day, epoch_us(timezone(tz, midnight - INTERVAL 1 MICROSECOND)) + 1 AS opens,
        epoch_us(timezone(tz, midnight + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)) + 1 AS closes
    FROM calendar
)
SELECT d.site_id, d.local_day, sum(if(is_on, least(until, closes) - greatest(since, opens), 0)) / 3.6e9 AS on_hours,
    count(*) FILTER (is_start AND s.local_day = d.local_day) AS n_starts
FROM days d JOIN spans s ON s.site_id = d.site_id AND since < closes AND until >= opens
GROUP BY ALL
