SELECT model_id, least(floor(confidence * 100 / 5) * 5, 95)::INT AS band, count(*) AS n_rows,
    count(*) FILTER (prediction = label) AS n_right, avg(confidence) AS mean_confidence, n_right / n_rows AS accuracy,
    avg((p_freezing - label) ** 2) AS brier
FROM saved_model_scores
WHERE confidence IS NOT NULL
GROUP BY model_id, band
