SELECT site_id, local_day, model_id, label, margin, prediction,
    CASE WHEN has_proba THEN 1 / (1 + exp(-margin)) END AS p_freezing,
    if(prediction = 1, p_freezing, 1 - p_freezing) AS confidence
FROM saved_model_margins JOIN sites USING (site_id, model_id)
