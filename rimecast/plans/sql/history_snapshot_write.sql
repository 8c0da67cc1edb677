SELECT site_id, sensor, local_day, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    sum(reading) AS reading_sum
FROM usable_readings
GROUP BY ALL
