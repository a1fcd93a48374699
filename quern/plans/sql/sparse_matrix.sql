-- Matrix lines: one trailing CR and edge spaces dropped, id then idx:weight entries; malformed lines left out.
WITH body AS (
    SELECT line_id, line, regexp_replace(regexp_replace(line, '\r$', ''), '^ +| +$', '', 'g') AS b FROM matrix_lines
), fields AS (
    SELECT line_id, line, string_split(b, ' ') AS f FROM body WHERE b <> ''
), checked AS (
    SELECT line_id, line, f[1] AS doc_id, f[2:] AS entries,
           len(list_filter(f[2:], lambda e: NOT regexp_full_match(e, '[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                        OR coalesce(TRY_CAST(split_part(e, ':', 1) AS BIGINT) > 2147483647, true))) AS bad
    FROM fields
)
SELECT line_id, doc_id,
       list_transform(entries, lambda e: {'idx': split_part(e, ':', 1)::INT, 'weight': split_part(e, ':', 2)::DOUBLE}) AS features
FROM checked WHERE bad = 0
