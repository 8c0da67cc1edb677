WITH loaded AS (
    SELECT record_id, site_id, document IS NOT NULL AS readable, document ->> '$.model_name' AS model_name,
        (document ->> '$.test_metrics.accuracy')::DOUBLE AS accuracy,
        (document ->> '$.test_metrics.f1_score')::DOUBLE AS f1_score,
        (document ->> '$.training_data.X_train_shape[0]')::BIGINT AS n_train,
        (document ->> '$.training_data.X_test_shape[0]')::BIGINT AS n_test,
        (document ->> '$.training_data.X_train_shape[1]')::BIGINT AS n_features,
        (document ->> '$.timestamp')::TIMESTAMP AS trained_at
    FROM record_documents
)
SELECT *, trained_at IS NOT NULL
    AND row_number() OVER (PARTITION BY site_id ORDER BY trained_at DESC NULLS LAST, record_id DESC) = 1 AS is_latest
FROM loaded
