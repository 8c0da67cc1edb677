-- Stored weather of known sites that has a time, with null for measures that are not finite.
SELECT site_id, kind, tz, timezone('UTC', w.ts) AS ts, timezone(tz, w.ts)::DATE AS local_day,
    CASE WHEN isfinite(temp_ext) THEN temp_ext END AS temp_ext,
    CASE WHEN isfinite(humid_ext) THEN humid_ext END AS humid_ext,
    CASE WHEN isfinite(sunshine_duration) THEN sunshine_duration END AS sunshine_duration
FROM weather_hours w JOIN sites USING (site_id)
WHERE w.ts IS NOT NULL
