-- DuckDB reads a skipped wall time as one hour later, and a repeated one as its second occurrence.
WITH listed AS (
    SELECT pull_id, site_id, kind, run_date, tz, generate_subscripts(hourly.time, 1)::INT AS hour_no,
        unnest(hourly.time) AS time_text, unnest(hourly.temperature_2m) AS temp_ext,
        unnest(hourly.relative_humidity_2m) AS humid_ext, unnest(hourly.sunshine_duration) / 3600 AS sunshine_duration
    FROM weather_pulls JOIN sites USING (site_id)
    WHERE status = 'ok'
),
timed AS (
    SELECT *, try_strptime(time_text, '%Y-%m-%dT%H:%M') AS wall, timezone(tz, wall) AS instant
    FROM listed
    WHERE regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d')
)
SELECT pull_id, hour_no, site_id, kind, run_date,
    timezone('UTC', if(timezone(tz, instant) = wall, instant, timezone(tz, date_trunc('hour', wall)))) AS ts,
    temp_ext, humid_ext, sunshine_duration
FROM timed
WHERE timezone(tz, instant - INTERVAL 1 HOUR) != wall
