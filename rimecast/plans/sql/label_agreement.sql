WITH labelled AS (
    SELECT *, (local_day <= DATE '2025-04-01' OR local_day >= DATE '2025-10-26')::BIGINT AS cutoff_label,
        (strftime(local_day + 1, '%m-%d') NOT BETWEEN '04-03' AND '10-31' OR local_day + 1 = DATE '2025-10-27')::BIGINT
            AS season_label
    FROM switch_labels
)
SELECT local_day, cutoff_label, season_label, count(*) AS n_sites, count(*) FILTER (switch_tomorrow = 1) AS n_on,
    count(*) FILTER (switch_today = 0 AND switch_tomorrow = 1) AS n_turned_on,
    count(*) FILTER (switch_today = 1 AND switch_tomorrow = 0) AS n_turned_off,
    avg((switch_tomorrow = cutoff_label)::INT) AS cutoff_agreement,
    avg((switch_tomorrow = season_label)::INT) AS season_agreement
FROM labelled
GROUP BY ALL
