WITH kept AS (SELECT pull_id, count(*) AS n, count(temp_ext) AS n_temp FROM weather_ingest GROUP BY pull_id)
SELECT pull_id, site_id, kind, run_date, status, if(status = 'ok', lengths[1], 0) AS n_times,
    coalesce(n, 0) AS n_kept, coalesce(n - n_temp, 0) AS n_null_temp
FROM weather_pulls LEFT JOIN kept USING (pull_id)
