WITH ranked AS (
    SELECT record_id, site_id, count(*) OVER (PARTITION BY record_id) AS n_candidates, model AS best_model,
        mean_f1 AS best_f1, lead(model) OVER by_score AS runner_up
    FROM fold_score_summary
    WHERE n_folds > 0 AND n_failed = 0
    WINDOW by_score AS (PARTITION BY record_id ORDER BY round(mean_f1, 9) DESC, model)
    QUALIFY row_number() OVER by_score = 1
)
SELECT ranked.*, model_name AS kept_model, coalesce(model_name = best_model, false) AS kept_is_best
FROM ranked JOIN training_record_load USING (record_id)
