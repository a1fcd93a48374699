-- Mean of each month against the mean of that calendar month over the years.
WITH readings AS (
WITH kv AS (
    SELECT line_id, line,
           CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS k,
           CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS v
    FROM reading_lines
), parts AS (
    SELECT line_id, line, v,
           regexp_extract(k, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
                          ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
    FROM kv
), typed AS (
    SELECT line_id, line,
           CASE WHEN p.y <> '' AND TRY_CAST(p.h AS INT) < 24 AND TRY_CAST(p.mi AS INT) < 60 AND TRY_CAST(p.s AS INT) < 60
                THEN try(make_timestamp(TRY_CAST(p.y AS BIGINT), TRY_CAST(p.mo AS BIGINT), TRY_CAST(p.d AS BIGINT), TRY_CAST(p.h AS BIGINT), TRY_CAST(p.mi AS BIGINT), TRY_CAST(p.s AS DOUBLE)))
           END AS ts,
           CASE WHEN strpos(v, 'c') > 0
                THEN regexp_replace(regexp_extract(v, '^(.*)c', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
           END AS num
    FROM parts
)
SELECT line_id, ts, num::DOUBLE AS value
FROM typed
WHERE ts IS NOT NULL
  AND regexp_full_match(num, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(num AS DOUBLE))
), months AS (
    SELECT year(ts)::INT AS year, (month(ts) - 1)::INT AS month, count(*) AS n, avg(value) AS mean
    FROM readings GROUP BY ALL
), usual AS (
    SELECT *, avg(mean) OVER (PARTITION BY month) AS normal FROM months
)
SELECT year, month, n,
       CASE WHEN abs(mean) <= 1e-9 THEN 0 ELSE mean END AS mean,
       CASE WHEN abs(normal) <= 1e-9 THEN 0 ELSE normal END AS normal,
       CASE WHEN abs(mean - normal) <= 1e-9 THEN 0 ELSE mean - normal END AS anomaly
FROM usual
