-- Mean rank change between rounds 1 and 2, each change truncated to thousandths, and the exact mean.
WITH lines AS (
    SELECT DISTINCT line FROM link_lines
), adj AS (
    SELECT string_split(line, chr(9)) AS f FROM lines
), named AS (
    SELECT f[1] AS src, unnest(f[2:]) AS dst FROM adj
), edges AS (
    SELECT src, dst FROM named WHERE dst <> ''
), nodes AS (
    SELECT f[1] AS node FROM adj UNION SELECT dst FROM edges
), deg AS (
    SELECT src, count(*)::DOUBLE AS deg FROM edges GROUP BY src
), total AS (
    SELECT count(*)::DOUBLE AS n FROM nodes
), r0 AS (
    SELECT node, 1.0::DOUBLE AS rank, deg.deg FROM nodes LEFT JOIN deg ON nodes.node = deg.src
), r1 AS (
    SELECT r0.node, r0.deg,
           0.15 / total.n + 0.85 * (coalesce(g.s, 0) + d.s / total.n) AS rank
    FROM r0 CROSS JOIN total
    CROSS JOIN (SELECT coalesce(sum(rank), 0) AS s FROM r0 WHERE deg IS NULL) d
    LEFT JOIN (SELECT e.dst, sum(r0.rank / r0.deg) AS s FROM edges e JOIN r0 ON e.src = r0.node GROUP BY e.dst) g
      ON g.dst = r0.node
), r2 AS (
    SELECT r1.node, r1.deg,
           0.15 / total.n + 0.85 * (coalesce(g.s, 0) + d.s / total.n) AS rank
    FROM r1 CROSS JOIN total
    CROSS JOIN (SELECT coalesce(sum(rank), 0) AS s FROM r1 WHERE deg IS NULL) d
    LEFT JOIN (SELECT e.dst, sum(r1.rank / r1.deg) AS s FROM edges e JOIN r1 ON e.src = r1.node GROUP BY e.dst) g
      ON g.dst = r1.node
)
SELECT sum(floor(abs(r2.rank - r1.rank) * 1000)) / (1000 * any_value(total.n)) AS delta,
       avg(abs(r2.rank - r1.rank)) AS exact_delta
FROM r1 JOIN r2 USING (node) CROSS JOIN total
