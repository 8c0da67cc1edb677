SELECT site_id, count(*) AS n_days, avg(on_hours) AS mean_on_hours, avg(outdoor_mean) AS mean_outdoor,
    CASE WHEN stddev_pop(outdoor_mean) >= 1e-6 THEN regr_slope(on_hours, outdoor_mean) END AS slope,
    CASE WHEN stddev_pop(outdoor_mean) >= 1e-6 THEN regr_intercept(on_hours, outdoor_mean) END AS intercept,
    CASE WHEN least(stddev_pop(outdoor_mean), stddev_pop(on_hours)) >= 1e-6 THEN corr(on_hours, outdoor_mean) ** 2 END
        AS r_squared
FROM boiler_runtime_daily JOIN indoor_outdoor_trend USING (site_id, local_day)
GROUP BY site_id
