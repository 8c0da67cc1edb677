SELECT i.site_id, i.kind, ts, pull_id, count(DISTINCT pull_id) OVER instant AS n_pulls, temp_ext, humid_ext,
    sunshine_duration
FROM weather_ingest i JOIN weather_pulls USING (pull_id)
WINDOW instant AS (PARTITION BY i.site_id, i.kind, ts)
QUALIFY row_number() OVER (instant ORDER BY fetched_at DESC, pull_id DESC, hour_no DESC) = 1
