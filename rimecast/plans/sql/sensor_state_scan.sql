WITH listed AS (
    SELECT pull_id, site_id, run_date, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
    FROM sensor_pulls
)
SELECT pull_id, record_no, site_id, run_date, record ->> 'entity_id' AS entity_id, record ->> 'state' AS state,
    record ->> 'last_changed' AS last_changed, record ->> 'last_updated' AS last_updated
FROM listed
