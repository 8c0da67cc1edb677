WITH margins AS (
    SELECT site_id, run_date AS target_date, feature_day, has_proba,
        intercept + coalesce(sum(weight * (value - center) / spread), 0) AS margin
    FROM run_feature_values
    JOIN sites USING (site_id)
    JOIN saved_models USING (model_id)
    LEFT JOIN model_weights USING (model_id, feature)
    GROUP BY site_id, run_date, feature_day, has_proba, intercept
)
SELECT site_id, target_date, feature_day, (margin > 0)::INT AS prediction,
    CASE WHEN has_proba THEN 1 / (1 + exp(-margin)) END AS p_freezing,
    if(prediction = 1, p_freezing, 1 - p_freezing) AS confidence,
    concat(
        'Date: ', target_date, ' - ', if(prediction = 1, 'FREEZING EXPECTED', 'No freezing expected'),
        printf(' (Probability: %.2f)', confidence)
    ) AS verdict
FROM margins
