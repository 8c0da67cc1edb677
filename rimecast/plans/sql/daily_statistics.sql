WITH calendar AS (
    SELECT site_id, unnest(generate_series(min(local_day), max(local_day), INTERVAL 1 DAY))::DATE AS local_day
    FROM aligned_hours
    GROUP BY site_id
),
named AS (
    SELECT site_id, local_day, hour_ts,
        temp_ext AS external_temp, temp_int AS internal_temp, temp_forecast AS forecast_temp,
        humid_ext AS external_humid, humid_int AS internal_humid, humid_forecast AS forecast_humid,
        sunshine_duration AS external_sunshine, sunshine_duration_forecast AS forecast_sunshine,
        temp_diff_int_ext AS computed_temp_diff_int_ext, humid_diff_int_ext AS computed_humid_diff_int_ext
    FROM calendar LEFT JOIN aligned_hours USING (site_id, local_day)
)
SELECT site_id, local_day, count(hour_ts) AS n_hours,
    avg(COLUMNS('.*(temp|humid|sunshine).*')) AS "\0_mean",
    max(COLUMNS('.*(temp|humid|sunshine).*')) AS "\0_max",
    min(COLUMNS('.*(temp|humid).*')) AS "\0_min",
    coalesce(sum(COLUMNS('.*sunshine')), 0) AS "\0_sum",
    max(COLUMNS('..ternal_(temp|humid)')) - min(COLUMNS('..ternal_(temp|humid)')) AS "\0_delta"
FROM named
GROUP BY site_id, local_day
