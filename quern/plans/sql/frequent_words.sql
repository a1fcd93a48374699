-- Non-empty tokens with at least 0.075% of all such tokens (between the 0.05% and 0.1% bounds).
WITH tokens AS (
    SELECT unnest(string_split(regexp_replace(line, ' +$', ''), ' ')) AS word
    FROM post_lines
    WHERE NOT regexp_matches(line, '^ +$')
), kept AS (
    SELECT word FROM tokens WHERE word <> ''
), counts AS (
    SELECT word, count(*)::BIGINT AS n_est FROM kept GROUP BY word
)
SELECT word, n_est FROM counts WHERE n_est >= (SELECT count(*) FROM kept) * 0.00075
