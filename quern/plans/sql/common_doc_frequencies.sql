-- Terms whose document frequency is at least 0.075% of N (between the 0.05% and 0.1% bounds).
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
)
SELECT term, df AS df_est FROM df CROSS JOIN n WHERE df >= n * 0.00075
