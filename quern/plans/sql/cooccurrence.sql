-- n(i, j): sum over users of the product of their rating counts for i and j.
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
), counts AS (
    SELECT user_id, item_id, count(*)::BIGINT AS c, sum(pref) AS p FROM ratings GROUP BY user_id, item_id
), cooc AS (
    SELECT x.item_id AS item_a, y.item_id AS item_b, sum(x.c * y.c)::BIGINT AS n
    FROM counts x JOIN counts y ON x.user_id = y.user_id
    GROUP BY x.item_id, y.item_id
), scores AS (
    SELECT p.user_id, cooc.item_b AS item_id, sum(p.p * cooc.n) AS score
    FROM counts p JOIN cooc ON p.item_id = cooc.item_a
    GROUP BY p.user_id, cooc.item_b
)
SELECT item_a, item_b, n FROM cooc
