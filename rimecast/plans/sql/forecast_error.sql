WITH errors AS (
    SELECT site_id, measure, avg(value) FILTER (kind = 'forecast') - avg(value) FILTER (kind = 'historical') AS miss
    FROM weather_hours UNPIVOT (value FOR measure IN (temp_ext, humid_ext, sunshine_duration))
    WHERE ts IS NOT NULL AND isfinite(value)
    GROUP BY site_id, measure, ts
)
SELECT site_id, measure, count(*) AS n_hours, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
FROM errors
WHERE miss IS NOT NULL
GROUP BY ALL
