-- Stored readings of known sites that have a time and a finite value.
SELECT site_id, sensor, tz, timezone('UTC', ts) AS ts, reading, timezone(tz, ts) AS wall, wall::DATE AS local_day
FROM readings JOIN sites USING (site_id)
WHERE ts IS NOT NULL AND isfinite(reading)
