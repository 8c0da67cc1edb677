WITH days AS (
    SELECT *, tz AS zone, strftime(local_day, '%Y-%m') AS month
    FROM daily_statistics JOIN sites USING (site_id)
    WHERE n_hours > 0
)
SELECT coalesce(zone, 'all') AS tz, coalesce(month, 'all') AS year_month, count(DISTINCT site_id) AS n_sites,
    count(*) AS n_days, count(*) FILTER (external_temp_min < 0) AS n_frost_days,
    avg(internal_temp_mean) AS mean_indoor, avg(external_temp_mean) AS mean_outdoor,
    avg(internal_humid_mean) AS mean_indoor_humid, min(internal_temp_min) AS coldest_indoor
FROM days
GROUP BY CUBE (zone, month)
HAVING n_days > 0
