SELECT site_id, ts - INTERVAL 24 HOURS AS hour_ts, temp_ext AS temp_forecast, humid_ext AS humid_forecast,
    sunshine_duration AS sunshine_duration_forecast
FROM timed_weather
QUALIFY local_day > min(local_day) OVER (PARTITION BY site_id)
