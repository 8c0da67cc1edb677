WITH readings AS (SELECT site_id, sensor, timezone('UTC', r.ts) AS ts, reading FROM merged_readings r),
weather_hours AS (SELECT * REPLACE (timezone('UTC', ts) AS ts) FROM weather_upsert)
SELECT * FROM {{feature_table_build}}
