-- Every saved model's margin for every row of the feature table.
WITH sums AS (
    SELECT site_id, local_day, model_id, sum(weight * (value - center) / spread) AS total
    FROM feature_values JOIN model_weights USING (feature)
    GROUP BY ALL
),
wanted AS (
    SELECT site_id, local_day, freezing_on_tomorrow AS label,
        unnest((SELECT list(model_id) FROM saved_models)) AS model_id
    FROM feature_table_build
)
SELECT site_id, local_day, model_id, label, has_proba, intercept + coalesce(total, 0) AS margin,
    (margin > 0)::INT AS prediction
FROM wanted JOIN saved_models USING (model_id) LEFT JOIN sums USING (site_id, local_day, model_id)
