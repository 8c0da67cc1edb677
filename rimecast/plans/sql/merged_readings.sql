-- The stored readings, and the pulled ones for the instants that those lack.
SELECT site_id, sensor, ts, local_day, reading, false AS added FROM usable_readings
UNION ALL
SELECT site_id, sensor, ts, local_day, reading, true
FROM sensor_ingest ANTI JOIN usable_readings USING (site_id, sensor, ts)
