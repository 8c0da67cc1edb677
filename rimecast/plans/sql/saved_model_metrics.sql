SELECT model_id, model_name, count(label) AS n_rows,
    count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 1 AND label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND label = 1) AS fn, count(*) FILTER (prediction = 0 AND label = 0) AS tn,
    (tp + tn) / nullif(n_rows, 0) AS accuracy, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM saved_models LEFT JOIN saved_model_margins USING (model_id)
GROUP BY model_id, model_name
