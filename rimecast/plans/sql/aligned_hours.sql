SELECT site_id, hour_ts, timezone(tz, timezone('UTC', hour_ts))::DATE AS local_day, h.* EXCLUDE (site_id, hour_ts),
    temp_int - temp_ext AS temp_diff_int_ext, humid_int - humid_ext AS humid_diff_int_ext
FROM hourly_outer_align h JOIN sites USING (site_id)
WHERE temp_int IS NOT NULL AND temp_ext IS NOT NULL
