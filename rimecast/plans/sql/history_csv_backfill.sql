WITH offered AS (
    SELECT site_id, sensor, timezone(tz, timezone('UTC', ts))::DATE AS local_day, count(*) AS n_offered
    FROM (SELECT DISTINCT * FROM history_csv_import) JOIN sites USING (site_id)
    GROUP BY ALL
)
SELECT site_id, sensor, local_day, n_offered, h.n_rows IS NULL AS added, coalesce(h.n_rows, n_offered) AS n_rows
FROM offered LEFT JOIN history_snapshot_write h USING (site_id, sensor, local_day)
