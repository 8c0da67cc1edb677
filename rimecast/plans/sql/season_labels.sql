SELECT DISTINCT site_id, local_day,
    (strftime(local_day + 1, '%m-%d') NOT BETWEEN '04-03' AND '10-31' OR local_day + 1 = DATE '2025-10-27')::BIGINT
        AS season_label,
    (local_day <= DATE '2025-04-01' OR local_day >= DATE '2025-10-26')::BIGINT AS cutoff_label
FROM usable_readings
