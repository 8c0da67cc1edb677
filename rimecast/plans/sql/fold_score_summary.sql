WITH models AS (
    SELECT record_id, site_id,
        unnest(map_entries((document -> '$.cv_results')::MAP(VARCHAR, JSON)), recursive := true)
    FROM record_documents
),
listed AS (SELECT record_id, key AS model, site_id, coalesce((value -> '$.scores')::DOUBLE[], []) AS scores FROM models)
SELECT record_id, model, site_id, list_count(scores) AS n_folds, len(scores) - n_folds AS n_failed,
    list_avg(scores) AS mean_f1, list_stddev_pop(scores) AS std_f1, list_min(scores) AS min_f1
FROM listed
