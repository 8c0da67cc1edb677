WITH days AS (
    SELECT site_id, sensor, local_day, count(*) AS n,
        lead(local_day) OVER (PARTITION BY site_id, sensor ORDER BY local_day) - local_day - 1 AS hole
    FROM usable_readings
    GROUP BY site_id, sensor, local_day
)
SELECT site_id, sensor, sum(n)::BIGINT AS n_rows, min(local_day) AS first_day, max(local_day) AS last_day,
    count(*) AS n_days, last_day - first_day + 1 - n_days AS n_missing_days, coalesce(max(hole), 0) AS longest_hole,
    arg_max(n, local_day) AS n_last_day
FROM days
GROUP BY site_id, sensor
