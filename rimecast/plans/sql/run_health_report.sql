WITH sensor AS (SELECT site_id, run_date, count(DISTINCT pull_id) AS n_sensor FROM sensor_payloads GROUP BY ALL),
weather AS (SELECT site_id, run_date, count(DISTINCT pull_id) AS n_weather FROM weather_payloads GROUP BY ALL),
scored AS (
    SELECT site_id, run_date, feature_day, (count(*) - count(value))::INT AS n_null_features
    FROM run_feature_values
    GROUP BY ALL
)
SELECT site_id, run_date, coalesce(n_sensor, 0) AS n_sensor_pulls, coalesce(n_weather, 0) AS n_weather_pulls,
    feature_day, (run_date - feature_day)::INT AS age_days, n_null_features,
    CASE
        WHEN feature_day IS NULL THEN 'no_features'
        WHEN model_name IS NULL THEN 'no_model'
        WHEN age_days > 1 THEN 'stale'
        WHEN n_null_features > 0 THEN 'incomplete'
        ELSE 'ok'
    END AS status
FROM sensor
FULL JOIN weather USING (site_id, run_date)
LEFT JOIN scored USING (site_id, run_date)
LEFT JOIN sites USING (site_id)
LEFT JOIN saved_models USING (model_id)
