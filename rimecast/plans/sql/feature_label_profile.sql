SELECT feature, count(value) AS n_values, count(*) - count(value) AS n_null, min(value) AS min_value,
    max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_value,
    avg(value) FILTER (label = 1) AS mean_freezing, avg(value) FILTER (label = 0) AS mean_mild,
    CASE WHEN std_value >= 1e-9 AND mean_freezing - mean_mild IS NOT NULL THEN corr(value, label) END AS label_corr
FROM feature_values
GROUP BY feature
