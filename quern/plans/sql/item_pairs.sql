-- Ordered pairs of one user's rating rows, each row with itself included.
WITH fields AS (
    SELECT line_id, line, regexp_split_to_array(line, '[\t,]') AS f FROM rating_lines
), parsed AS (
    SELECT line_id, line,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
           CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS pref
    FROM fields
), ratings AS (
    SELECT line_id, user_id, item_id, pref FROM parsed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND pref IS NOT NULL
)
SELECT x.user_id, x.item_id AS item_a, y.item_id AS item_b FROM ratings x JOIN ratings y ON x.user_id = y.user_id
