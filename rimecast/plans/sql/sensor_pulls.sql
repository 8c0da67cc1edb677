-- Each hub response once, with its first list of records if it is a list of lists of objects.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(payload) THEN payload END AS body
    FROM sensor_payloads
)
SELECT pull_id, site_id, requested_entity, run_date, fetched_at, http_status,
    CASE WHEN json_type(body) = 'ARRAY'
        AND list_has_all(['ARRAY'], json_type(body, '$[*]'))
        AND list_has_all(['OBJECT'], json_type(body, '$[*][*]'))
    THEN json_extract(body, '$[0][*]') END AS records
FROM parsed
