WITH sites AS (SELECT run_id AS site_id, tz FROM run_sites),
readings AS (
    SELECT run_id AS site_id, sensor, timezone('UTC', r.ts) AS ts, reading
    FROM run_lookback_readings r JOIN run_sites USING (site_id, run_date)
),
weather_hours AS (
    SELECT run_id AS site_id, w.kind, timezone('UTC', w.ts) AS ts, temp_ext, humid_ext, sunshine_duration,
        w.run_date - timezone(tz, timezone('UTC', w.ts))::DATE AS age
    FROM weather_ingest w JOIN run_sites USING (site_id, run_date) JOIN weather_pulls USING (pull_id)
    WHERE if(w.kind = 'forecast', age = 0, age BETWEEN 1 AND 8)
    QUALIFY rank() OVER (PARTITION BY run_id, w.kind, w.ts ORDER BY fetched_at DESC, pull_id DESC) = 1
)
SELECT r.site_id, run_date, local_day AS feature_day, f.* EXCLUDE (site_id, local_day, freezing_on_tomorrow)
FROM {{feature_table_build}} f JOIN run_sites r ON run_id = f.site_id
QUALIFY local_day = max(local_day) OVER (PARTITION BY run_id)
