WITH decoded AS (
    SELECT pull_id, record_no, sensor, site_id, run_date, tz,
        CASE WHEN regexp_full_match(
            last_changed, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
        ) THEN try_cast(
            last_changed || if(regexp_matches(last_changed, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ
        ) END AS instant,
        CASE
            WHEN value_type = 'binary' THEN CASE state WHEN 'on' THEN 1 WHEN 'off' THEN 0 END
            WHEN regexp_full_match(state, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(state AS DOUBLE)) THEN try_cast(state AS DOUBLE)
        END AS reading
    FROM sensor_state_scan JOIN sites USING (site_id) JOIN sensors USING (site_id, entity_id)
    WHERE sensor_role = 'input'
)
SELECT pull_id, record_no, sensor, site_id, run_date, timezone('UTC', instant) AS ts,
    timezone(tz, instant)::DATE AS local_day, reading,
    CASE WHEN instant IS NULL THEN 'bad_time' WHEN reading IS NULL THEN 'bad_state' ELSE 'ok' END AS outcome
FROM decoded
