SELECT * FROM daily_prediction_run QUALIFY target_date = max(target_date) OVER (PARTITION BY site_id)
