SELECT d.site_id, sensor, ts, local_day, reading, pull_id
FROM sensor_state_decode d JOIN sensor_pulls USING (pull_id)
WHERE outcome = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY d.site_id, sensor, ts ORDER BY fetched_at DESC, pull_id DESC, record_no DESC
) = 1
