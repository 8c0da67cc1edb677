WITH texts AS (
    SELECT doc_id, item_id, item_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT item_id::VARCHAR AS item_id, row_number() OVER () AS item_no, text FROM benchmark)),
items AS (SELECT *, least(len(words), 10) AS width FROM texts WHERE item_no IS NOT NULL AND len(words) > 0),
item_windows AS (
    SELECT item_id, item_no, item_word, array_to_string(words[item_word + 1 : item_word + width], ' ') AS phrase
    FROM (SELECT *, unnest(range(len(words) - width + 1)) AS item_word FROM items)),
doc_windows AS (
    SELECT doc_id, width, doc_word, array_to_string(words[doc_word + 1 : doc_word + width], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(len(words) - width + 1)) AS doc_word
        FROM texts, (SELECT DISTINCT width FROM items) WHERE item_no IS NULL)),
-- Windows that follow each other in both the document and the item share a match_no.
hits AS (
    SELECT *, doc_word - item_word AS shift,
        doc_word - row_number() OVER (PARTITION BY doc_id, item_no, doc_word - item_word ORDER BY doc_word) AS match_no
    FROM doc_windows JOIN item_windows USING (phrase)),
matches AS (
    SELECT doc_id, item_id, range(min(doc_word), max(doc_word + width)) AS covered
    FROM hits GROUP BY doc_id, item_id, item_no, shift, match_no),
found AS (
    SELECT doc_id, list_unique(flatten(list(covered)))::BIGINT AS n_hit,
        list_sort(list_distinct(list(item_id))) AS item_ids, max(len(covered)) AS longest_match
    FROM matches GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated,
    coalesce(longest_match, 0) AS longest_match
FROM texts LEFT JOIN found USING (doc_id) WHERE item_no IS NULL
