-- Each accepted doc_id with its (idx, log2 weight) entries sorted by idx; empty list when it has no terms.
WITH stripped AS (
    SELECT line_id, line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM post_lines
), docs AS (
    SELECT line_id, regexp_replace(split_part(s, chr(9), 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS doc_id, regexp_replace(split_part(s, chr(9), 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
    FROM stripped
    WHERE strpos(s, chr(9)) > 0
), terms AS (
    SELECT doc_id,
           unnest(regexp_extract_all(regexp_replace(lower(text), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+')) AS term
    FROM docs
), tf AS (
    SELECT doc_id, term, count(*)::BIGINT AS tf FROM terms GROUP BY doc_id, term
), df AS (
    SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term
), n AS (
    SELECT count(*)::BIGINT AS n FROM docs
), weights AS (
    SELECT doc_id, term, tf * ln((n // df)::DOUBLE) AS weight FROM tf JOIN df USING (term) CROSS JOIN n
), placed AS (
    SELECT line_id, doc_id,
           regexp_extract_all(regexp_replace(lower(text), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+') AS ts
    FROM docs
), occurrences AS (
    SELECT line_id, doc_id, ts[i] AS term, i AS pos FROM placed, range(1, len(ts) + 1) AS r(i)
), firsts AS (
    SELECT term, min({'l': line_id, 'p': pos}) AS first FROM occurrences GROUP BY term
), vocab AS (
    SELECT term, (row_number() OVER (ORDER BY first.l, first.p) - 1)::INT AS idx FROM firsts
), entries AS (
    SELECT doc_id, list({'idx': idx, 'weight': tf * log2(n::DOUBLE / df)} ORDER BY idx) AS features
    FROM tf JOIN df USING (term) JOIN vocab USING (term) CROSS JOIN n GROUP BY doc_id
)
SELECT d.doc_id, coalesce(e.features, []) AS features FROM (SELECT DISTINCT doc_id FROM docs) d LEFT JOIN entries e USING (doc_id)
