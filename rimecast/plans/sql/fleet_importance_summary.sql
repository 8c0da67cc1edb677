SELECT feature, count(*) AS n_sites, count(*) FILTER (permutation > 0) AS n_helpful,
    count(*) FILTER (permutation < 0) AS n_harmful, avg(permutation) AS mean_permutation, avg(native) AS mean_native,
    (row_number() OVER (ORDER BY round(avg(permutation), 9) DESC, feature))::INT AS fleet_rank
FROM rank_importances JOIN training_record_load USING (record_id)
WHERE is_latest
GROUP BY feature
