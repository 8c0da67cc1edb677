WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
strings AS (
    SELECT doc_id, start, md5_number(bytes[start + 1 : start + 200]) AS content
    FROM (SELECT *, unnest(range(n_bytes - 199)) AS start FROM texts)),
-- The strings that occur twice, and the end of every text.
cuts AS (
    SELECT doc_id, start, start + 200 AS stop FROM strings QUALIFY count(*) OVER (PARTITION BY content) > 1
    UNION ALL
    SELECT doc_id, n_bytes, NULL FROM texts),
kept AS (
    SELECT doc_id, coalesce(previous_stop, 0) AS since, start, stop
    FROM (SELECT *, lag(stop) OVER (PARTITION BY doc_id ORDER BY start) AS previous_stop FROM cuts)
    WHERE previous_stop IS NULL OR start > previous_stop)
SELECT doc_id, n_bytes, n_bytes - sum(start - since)::BIGINT AS n_removed, count(stop) AS n_spans,
    sha256(unhex(string_agg(hex(bytes[since + 1 : start]), '' ORDER BY start))) AS kept_sha256
FROM texts JOIN kept USING (doc_id) GROUP BY doc_id, n_bytes
