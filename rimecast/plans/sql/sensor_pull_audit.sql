WITH landings AS (SELECT pull_id, count(*) AS n_landed FROM sensor_payloads GROUP BY pull_id),
routed AS (
    SELECT pull_id, count(DISTINCT record_no) AS n_routed, count(DISTINCT record_no) FILTER (outcome = 'ok') AS n_ok
    FROM sensor_state_decode GROUP BY pull_id
)
SELECT pull_id, site_id, requested_entity, run_date,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN records IS NULL THEN 'malformed'
        WHEN len(records) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    n_landed, coalesce(len(records), 0) AS n_records, n_records - coalesce(n_routed, 0) AS n_unrouted,
    coalesce(n_ok, 0) AS n_decoded, coalesce(n_routed - n_ok, 0) AS n_rejected
FROM sensor_pulls JOIN landings USING (pull_id) LEFT JOIN routed USING (pull_id)
