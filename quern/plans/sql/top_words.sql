-- The 100 most frequent non-empty tokens, ties broken by the token.
WITH tokens AS (
    SELECT unnest(string_split(regexp_replace(line, ' +$', ''), ' ')) AS word
    FROM post_lines
    WHERE NOT regexp_matches(line, '^ +$')
), counts AS (
    SELECT word, count(*)::BIGINT AS n FROM tokens WHERE word <> '' GROUP BY word
)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS pos, word, n
FROM counts
QUALIFY pos <= 100
