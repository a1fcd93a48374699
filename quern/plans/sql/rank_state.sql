-- Saved rank lines with a finite decimal rank: page, rank and non-empty link fields.
WITH f AS (SELECT line_id, string_split(line, chr(9)) AS f FROM rank_state_lines)
SELECT line_id, f[1] AS node, TRY_CAST(f[2] AS DOUBLE) AS rank, list_filter(f[3:], lambda x: x <> '') AS neighbors
FROM f
WHERE regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[2] AS DOUBLE))
