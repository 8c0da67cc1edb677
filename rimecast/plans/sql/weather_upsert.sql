WITH candidates AS (
    SELECT *, 'stored' AS origin FROM timed_weather
    UNION ALL BY NAME
    SELECT i.*, fetched_at, 'pulled' AS origin FROM weather_ingest i JOIN weather_pulls USING (pull_id)
)
SELECT site_id, ts, kind, origin, temp_ext, humid_ext, sunshine_duration
FROM candidates
WHERE temp_ext IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, ts
    ORDER BY kind DESC, origin, fetched_at DESC, pull_id DESC, hour_no DESC, temp_ext DESC, humid_ext DESC NULLS LAST,
        sunshine_duration DESC NULLS LAST
) = 1
