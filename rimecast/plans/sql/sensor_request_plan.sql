WITH runs AS (SELECT site_id, run_date FROM sensor_payloads UNION SELECT site_id, run_date FROM weather_payloads),
entities AS (SELECT DISTINCT site_id, entity_id AS requested_entity FROM sensors WHERE sensor_role = 'input')
SELECT site_id, run_date, requested_entity, strftime(run_date - 8, '%Y-%m-%dT00:00:00Z') AS start_time,
    strftime(run_date - 1, '%Y-%m-%dT23:59:59Z') AS end_time, count(pull_id) AS n_attempts,
    count(records) = 0 AS must_retry
FROM runs JOIN entities USING (site_id) LEFT JOIN sensor_pulls USING (site_id, run_date, requested_entity)
GROUP BY site_id, run_date, requested_entity
