WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
runs AS (
    SELECT doc_id, width, line_no AS first_line, max(line_no) OVER ahead AS last_line,
        list(line) OVER ahead AS content, sum(strlen(line)) OVER ahead AS n_bytes,
        width = 1 AND NOT regexp_matches(line, '[^ \t-\r][ \t-\r]+[^ \t-\r]') AS is_word
    FROM lines, range(1, 4) AS widths(width) WHERE regexp_matches(line, '[^ \t-\r]')
    WINDOW ahead AS (PARTITION BY doc_id, width ORDER BY line_no ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)),
later_runs AS (
    SELECT * FROM runs, (SELECT count(*) AS n_all FROM runs WHERE width = 1) WHERE len(content) = width
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1 AND (width = 3 OR n_bytes >= 32
        OR count(*) OVER (PARTITION BY content) >= greatest(10, if(is_word, n_all / 1000, 0)))),
deleted AS (SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS line_no, true AS gone FROM later_runs)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed,
    if(n_lines > 0, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), ''), NULL) AS text
FROM (SELECT doc_id FROM documents) LEFT JOIN lines USING (doc_id) LEFT JOIN deleted USING (doc_id, line_no)
GROUP BY doc_id
