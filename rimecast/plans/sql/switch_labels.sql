WITH closings AS (
    SELECT site_id, local_day, last(reading != 0 ORDER BY ts, reading != 0)::BIGINT AS state
    FROM usable_readings
    WHERE sensor = 'freezing'
    GROUP BY ALL
),
calendar AS (
    SELECT site_id, unnest(
        generate_series(min(local_day) FILTER (sensor = 'freezing'), max(local_day), INTERVAL 1 DAY)
    )::DATE AS local_day
    FROM usable_readings
    GROUP BY site_id
)
SELECT site_id, local_day, state AS switch_today,
    lead(state) OVER (PARTITION BY site_id ORDER BY local_day) AS switch_tomorrow
FROM calendar ASOF JOIN closings USING (site_id, local_day)
QUALIFY switch_tomorrow IS NOT NULL
