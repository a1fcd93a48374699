-- N: the number of accepted post lines.
WITH stripped AS (
    SELECT line_id, line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM post_lines
), docs AS (
    SELECT line_id, regexp_replace(split_part(s, chr(9), 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS doc_id, regexp_replace(split_part(s, chr(9), 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
    FROM stripped
    WHERE strpos(s, chr(9)) > 0
)
SELECT count(*)::BIGINT AS n FROM docs
