WITH days AS (
    SELECT w.site_id, local_day, count(*) AS n_hours, avg(hourly_value) AS indoor_mean, avg(temp_ext) AS outdoor_mean,
        avg(hourly_value - temp_ext) AS diff_mean
    FROM timed_weather w JOIN hourly_resample h ON h.site_id = w.site_id AND hour_ts = ts
    WHERE kind = 'historical' AND sensor = 'temperature' AND hourly_value - temp_ext IS NOT NULL
    GROUP BY ALL
)
SELECT *, avg(diff_mean) OVER (PARTITION BY site_id ORDER BY local_day RANGE INTERVAL 2 DAYS PRECEDING) AS diff_ma3
FROM days
