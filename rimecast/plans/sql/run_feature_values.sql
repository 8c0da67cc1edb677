-- The rows that runs score, with one row per run and feature.
SELECT site_id, run_date, feature_day, feature, value
FROM run_feature_rows
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (site_id, run_date, feature_day))))
