-- Each weather response once, with its status and its four hourly lists.
WITH parsed AS (
    SELECT DISTINCT * EXCLUDE (payload), json_transform(
        json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.hourly'),
        '{"time": ["VARCHAR"], "temperature_2m": ["DOUBLE"], "relative_humidity_2m": ["DOUBLE"],
          "sunshine_duration": ["DOUBLE"]}'
    ) AS hourly
    FROM weather_payloads
),
measured AS (
    SELECT *, [
        len(hourly.time), len(hourly.temperature_2m), len(hourly.relative_humidity_2m), len(hourly.sunshine_duration)
    ] AS lengths
    FROM parsed
)
SELECT *,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN list_count(lengths) < 4 THEN 'malformed'
        WHEN list_unique(lengths) > 1 THEN 'ragged'
        WHEN lengths[1] = 0 THEN 'empty'
        ELSE 'ok'
    END AS status
FROM measured
