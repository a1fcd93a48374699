-- Friendships as order-free pairs, listed in either direction.
WITH adj AS (
    SELECT string_split(line, chr(9)) AS f FROM friend_lines
), named AS (
    SELECT f[1] AS src, unnest(f[2:]) AS dst FROM adj
), edges AS (
    SELECT DISTINCT src, dst FROM named WHERE dst <> ''
), direct AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges
), pairs AS (
    SELECT x.src AS via, x.dst AS a, y.dst AS b FROM edges x JOIN edges y ON x.src = y.src AND x.dst < y.dst
), mutual AS (
    SELECT a, b, count(*)::BIGINT AS mutual FROM pairs
    WHERE NOT EXISTS (SELECT 1 FROM direct d WHERE d.a = pairs.a AND d.b = pairs.b)
    GROUP BY a, b
), suggestions AS (
    SELECT a AS "user", b AS candidate, mutual FROM mutual
    UNION ALL
    SELECT b AS "user", a AS candidate, mutual FROM mutual
)
SELECT a, b FROM direct
