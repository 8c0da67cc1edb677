-- The feature table with one row per site, day and feature.
SELECT site_id, local_day, freezing_on_tomorrow AS label, feature, value
FROM feature_table_build
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (site_id, local_day, freezing_on_tomorrow))))
