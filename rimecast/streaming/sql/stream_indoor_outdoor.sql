WITH outdoor AS (
    SELECT site_id, ts AS hour_ts, local_day, avg(temp_ext) AS temp_ext
    FROM timed_weather
    WHERE kind = 'historical' AND temp_ext IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, local_day, count(*) AS n_hours, avg(hourly_value - temp_ext) AS diff_mean,
    min(hourly_value - temp_ext) AS diff_min, max(hourly_value - temp_ext) AS diff_max
FROM hourly_resample JOIN outdoor USING (site_id, hour_ts)
WHERE sensor = 'temperature' AND n_readings > 0
GROUP BY ALL
