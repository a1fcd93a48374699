-- Matrix lines with a malformed entry, unchanged (the free-text reason is left out).
WITH body AS (
    SELECT line_id, line, regexp_replace(regexp_replace(line, '\r$', ''), '^ +| +$', '', 'g') AS b FROM matrix_lines
), fields AS (
    SELECT line_id, line, string_split(b, ' ') AS f FROM body WHERE b <> ''
)
SELECT line_id, line FROM fields
WHERE len(list_filter(f[2:], lambda e: NOT regexp_full_match(e, '[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                  OR coalesce(TRY_CAST(split_part(e, ':', 1) AS BIGINT) > 2147483647, true))) > 0
