-- Post lines the document reader rejects, unchanged (the free-text reason is left out).
WITH stripped AS (
    SELECT line_id, line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM post_lines
)
SELECT line_id, line FROM stripped WHERE strpos(s, chr(9)) = 0
