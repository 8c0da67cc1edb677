WITH compared AS (
    SELECT site_id, sensor, local_day,
        CASE
            WHEN bool_or(r.ts = p.ts AND r.reading = p.reading) THEN 'same'
            WHEN bool_or(r.ts = p.ts) THEN 'changed'
            WHEN count(r.ts) > 0 THEN 'late'
            ELSE 'new'
        END AS finding
    FROM sensor_ingest p LEFT JOIN usable_readings r USING (site_id, sensor, local_day)
    GROUP BY site_id, sensor, local_day, p.ts
)
SELECT site_id, sensor, local_day, count(*) AS n_pulled, count(*) FILTER (finding = 'same') AS n_same,
    count(*) FILTER (finding = 'changed') AS n_changed, count(*) FILTER (finding = 'late') AS n_late,
    count(*) FILTER (finding = 'new') AS n_new
FROM compared
GROUP BY ALL
