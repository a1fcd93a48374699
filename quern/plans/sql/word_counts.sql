-- Every space-separated token of every post line and its number of occurrences.
-- Trailing spaces give no token, a line of only spaces gives none, an empty line gives one empty token.
WITH tokens AS (
    SELECT unnest(string_split(regexp_replace(line, ' +$', ''), ' ')) AS word
    FROM post_lines
    WHERE NOT regexp_matches(line, '^ +$')
)
SELECT word, count(*)::BIGINT AS n
FROM tokens
GROUP BY word
