WITH lines AS (
    SELECT site_id, sensor, string_split(unnest(regexp_split_to_array(csv_text, '\r?\n|\r$')[2:]), ',') AS fields
    FROM history_files
),
typed AS (
    SELECT site_id, sensor, timezone('UTC', try_cast(trim(fields[1]) AS TIMESTAMPTZ)) AS ts,
        try_cast(fields[2] AS DOUBLE) AS reading
    FROM lines
    WHERE len(fields) = 2
        AND regexp_full_match(fields[1], ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?[+-]\d\d:\d\d *')
        AND regexp_full_match(fields[2], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
)
SELECT * FROM typed WHERE ts IS NOT NULL AND isfinite(reading)
