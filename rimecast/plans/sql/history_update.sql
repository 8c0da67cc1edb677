WITH offered AS (
    SELECT site_id, sensor, local_day, reading
    FROM sensor_ingest JOIN first_run_check USING (site_id)
    QUALIFY first_run OR local_day = max(local_day) OVER (PARTITION BY site_id, sensor)
),
updated AS (
    SELECT site_id, sensor, local_day, reading, false AS appended FROM usable_readings
    UNION ALL
    SELECT *, true FROM offered ANTI JOIN usable_readings USING (site_id, sensor, local_day)
)
SELECT site_id, sensor, local_day, count(*) AS n_rows, sum(reading) AS reading_sum, appended
FROM updated
GROUP BY ALL
