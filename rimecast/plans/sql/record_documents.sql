-- Each training record's text if it is a complete JSON object, else null.
WITH complete AS (
    SELECT record_id, site_id, CASE WHEN json_valid(record_json) THEN record_json END AS body FROM training_records
)
SELECT record_id, site_id, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS document
FROM complete
