-- Token counts of post lines without the empty token.
WITH tokens AS (
    SELECT unnest(string_split(regexp_replace(line, ' +$', ''), ' ')) AS word
    FROM post_lines
    WHERE NOT regexp_matches(line, '^ +$')
)
SELECT word, count(*)::BIGINT AS n
FROM tokens
WHERE word <> ''
GROUP BY word
