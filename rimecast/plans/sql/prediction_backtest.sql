SELECT site_id, date_trunc('month', local_day)::DATE AS month_start, count(*) AS n_days,
    count(*) FILTER (prediction = 1 AND switch_tomorrow = 1) AS tp,
    count(*) FILTER (prediction = 1 AND switch_tomorrow = 0) AS fp,
    count(*) FILTER (prediction = 0 AND switch_tomorrow = 1) AS fn,
    count(*) FILTER (prediction = 0 AND switch_tomorrow = 0) AS tn,
    (tp + tn) / n_days AS accuracy, count(*) FILTER (switch_today != switch_tomorrow) AS n_changes,
    count(*) FILTER (switch_today != switch_tomorrow AND prediction = switch_tomorrow) AS n_changes_hit
FROM saved_model_scores JOIN switch_labels USING (site_id, local_day)
GROUP BY site_id, month_start
