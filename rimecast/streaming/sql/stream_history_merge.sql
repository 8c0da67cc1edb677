SELECT site_id, sensor, local_day, count(*) AS n_rows, count(*) FILTER (added) AS n_added, sum(reading) AS reading_sum
FROM merged_readings
GROUP BY ALL
