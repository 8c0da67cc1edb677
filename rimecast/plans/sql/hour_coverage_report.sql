WITH indoor AS (
    SELECT site_id, hour_ts, filled FROM hourly_resample WHERE sensor = 'temperature' AND hourly_value IS NOT NULL
),
outdoor AS (
    SELECT DISTINCT site_id, ts AS hour_ts, kind FROM timed_weather WHERE kind = 'historical' AND temp_ext IS NOT NULL
),
days AS (
    SELECT site_id, tz, timezone(tz, timezone('UTC', hour_ts))::DATE AS local_day, count(filled) AS n_indoor,
        count(*) FILTER (filled) AS n_filled, count(kind) AS n_outdoor,
        count(kind) FILTER (filled IS NOT NULL) AS n_both
    FROM indoor FULL JOIN outdoor USING (site_id, hour_ts) JOIN sites USING (site_id)
    GROUP BY ALL
)
SELECT site_id, local_day,
    ((epoch(timezone(tz, local_day + TIME '23:59')) - epoch(timezone(tz, local_day - 1 + TIME '23:59'))) / 3600)::INT
        AS day_hours,
    n_indoor, n_filled, n_outdoor, n_both, n_both / day_hours AS coverage
FROM days
