WITH pulls AS (
    SELECT site_id, run_date AS target_date, 'sensor' AS kind, requested_entity AS subject, status AS answer
    FROM sensor_pull_audit
    UNION ALL
    SELECT site_id, run_date, kind, 'weather', status FROM weather_pulls
),
runs AS (
    SELECT *, (SELECT max(target_date) FROM pulls) + unnest([0, 1]) AS target_date FROM sites WHERE EXISTS (FROM pulls)
),
requests AS (
    SELECT DISTINCT site_id, target_date, 'sensor' AS kind, entity_id AS subject,
        strftime(target_date - 8, '%Y-%m-%dT00:00:00Z') AS range_start,
        strftime(target_date - 1, '%Y-%m-%dT23:59:59Z') AS range_end,
        NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude, NULL::VARCHAR AS tz
    FROM runs JOIN sensors USING (site_id)
    WHERE sensor_role = 'input'
    UNION ALL
    SELECT site_id, target_date, 'historical', 'weather', (target_date - 8)::VARCHAR, (target_date - 1)::VARCHAR,
        latitude, longitude, tz
    FROM runs
    UNION ALL
    SELECT site_id, target_date, 'forecast', 'weather', target_date::VARCHAR, target_date::VARCHAR,
        latitude, longitude, tz
    FROM runs
)
SELECT requests.*, count(answer) AS n_pulls,
    CASE WHEN count(answer) = 0 THEN 'missing' WHEN bool_or(answer = 'ok') THEN 'done' ELSE 'retry' END AS status
FROM requests LEFT JOIN pulls USING (site_id, target_date, kind, subject)
GROUP BY ALL
