-- Token counts of post lines per source file.
WITH tokens AS (
    SELECT file, unnest(string_split(regexp_replace(line, ' +$', ''), ' ')) AS word
    FROM post_lines
    WHERE NOT regexp_matches(line, '^ +$')
)
SELECT file, word, count(*)::BIGINT AS n
FROM tokens
GROUP BY file, word
