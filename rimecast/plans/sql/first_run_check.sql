WITH expected AS (
    SELECT site_id, sensor,
        NOT EXISTS (FROM usable_readings r WHERE r.site_id = s.site_id AND r.sensor = s.sensor) AS missing
    FROM sensors s
    WHERE sensor_role = 'input'
)
SELECT site_id, count(sensor) AS n_expected, count(*) FILTER (missing) AS n_missing,
    coalesce(string_agg(sensor, ',' ORDER BY sensor) FILTER (missing), '') AS missing_sensors,
    n_missing > 0 AS first_run
FROM sites LEFT JOIN expected USING (site_id)
GROUP BY site_id
