WITH observed AS (
    SELECT site_id, ts AS hour_ts, temp_ext, humid_ext, sunshine_duration FROM timed_weather WHERE kind = 'historical'
),
temperature AS (SELECT site_id, hour_ts, hourly_value AS temp_int FROM hourly_resample WHERE sensor = 'temperature'),
humidity AS (SELECT site_id, hour_ts, hourly_value AS humid_int FROM hourly_resample WHERE sensor = 'humidity')
SELECT *
FROM observed
FULL JOIN temperature USING (site_id, hour_ts)
FULL JOIN humidity USING (site_id, hour_ts)
FULL JOIN next_day_forecast USING (site_id, hour_ts)
