SELECT d.site_id, d.run_date, sensor, ts, reading, pull_id
FROM sensor_state_decode d JOIN sensor_pulls USING (pull_id)
WHERE outcome = 'ok' AND ts >= d.run_date - 8 AND ts < d.run_date
QUALIFY row_number() OVER (
    PARTITION BY d.site_id, d.run_date, sensor, ts ORDER BY fetched_at DESC, pull_id DESC, record_no DESC
) = 1
