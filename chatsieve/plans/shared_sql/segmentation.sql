-- Cleaned lines cut by longest match: the token that would start at each position, then a walk over them.
$chat,
dictionary AS (
    SELECT word FROM (SELECT word FROM segment_words UNION SELECT word FROM lexicon)
    WHERE word <> '' AND NOT contains(word, ' ')
),
places AS (
    SELECT line_id, place, substr(cleaned, place) AS rest
    FROM (SELECT line_id, cleaned, unnest(generate_series(1, length(cleaned))) AS place FROM cleaned_lines)
),
longest AS (
    SELECT line_id, place, arg_max(word, length(word)) AS word
    FROM (
        SELECT line_id, place, left(rest, size) AS word
        FROM places, (SELECT DISTINCT length(word) AS size FROM dictionary)
    )
    SEMI JOIN dictionary USING (word)
    GROUP BY ALL
),
token_at AS MATERIALIZED (
    SELECT line_id, place, coalesce(nullif(regexp_extract(rest, '^[0-9]+'), ''), word, left(rest, 1)) AS token
    FROM places LEFT JOIN longest USING (line_id, place)
),
walk AS (
    SELECT * FROM token_at WHERE place = 1
    UNION ALL
    SELECT next.* FROM walk JOIN token_at AS next
        ON next.line_id = walk.line_id AND next.place = walk.place + length(walk.token)
),
segmented_lines AS (
    SELECT line_id, log_day, uin, msgid, string_agg(token, ' ' ORDER BY place) AS words
    FROM walk JOIN cleaned_lines USING (line_id)
    WHERE token <> ' '
    GROUP BY ALL
)
