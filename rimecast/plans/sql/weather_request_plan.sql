WITH runs AS (SELECT site_id, run_date FROM sensor_payloads UNION SELECT site_id, run_date FROM weather_payloads),
requests AS (
    SELECT *, 'historical' AS kind, run_date - 8 AS start_date, run_date - 1 AS end_date FROM runs
    UNION ALL
    SELECT *, 'forecast', run_date, run_date FROM runs
)
SELECT site_id, run_date, kind, latitude, longitude, tz, start_date, end_date, count(pull_id) AS n_attempts,
    count(*) FILTER (status IN ('ok', 'empty')) = 0 AS must_retry
FROM requests JOIN sites USING (site_id) LEFT JOIN weather_pulls USING (site_id, run_date, kind)
GROUP BY ALL
