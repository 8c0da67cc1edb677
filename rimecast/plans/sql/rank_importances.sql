WITH entries AS (
    SELECT record_id, site_id, (document -> '$.feature_importance.native')::MAP(VARCHAR, DOUBLE) AS natives,
        unnest(map_entries((document -> '$.feature_importance.permutation')::MAP(VARCHAR, DOUBLE)), recursive := true)
    FROM record_documents
)
SELECT record_id, key[6:] AS feature, site_id, value AS permutation, natives[key] AS native,
    (row_number() OVER (PARTITION BY record_id ORDER BY value DESC, key))::INT AS importance_rank
FROM entries
WHERE starts_with(key, 'num__') AND value IS NOT NULL
