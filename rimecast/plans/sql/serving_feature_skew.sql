SELECT r.feature, count(r.value - t.value) AS n_both,
    count(*) FILTER ((r.value IS NULL) != (t.value IS NULL)) AS n_one_null, avg(r.value - t.value) AS mean_diff,
    avg(abs(r.value - t.value)) AS mean_abs_diff, max(abs(r.value - t.value)) AS max_abs_diff
FROM feature_table_refresh UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (site_id, local_day)))) t
JOIN run_feature_values r ON r.site_id = t.site_id AND feature_day = local_day AND r.feature = t.feature
GROUP BY r.feature
