-- The well-formed rows of each input, with their tokens.
message_rows AS (
    SELECT *, list_filter(string_split(words, ' '), lambda piece: piece <> '') AS tokens
    FROM messages
    WHERE words <> '' AND NOT regexp_matches(uin || msgid || words, '[\t\r\n]')
),
distinct_messages AS (
    SELECT uin, msgid, words, tokens, min(log_day) AS first_day, count(*) AS n_rows FROM message_rows GROUP BY ALL
),
message_words AS (SELECT uin, msgid, words, first_day, unnest(list_distinct(tokens)) AS word FROM distinct_messages),
corpus_counts AS (
    SELECT word, count(*) AS corpus_tf FROM (SELECT unnest(tokens) AS word FROM message_rows) GROUP BY word
),
exemplar_rows AS (
    SELECT *, list_filter(string_split(words, ' '), lambda piece: piece <> '') AS tokens
    FROM exemplars
    WHERE words <> '' AND NOT regexp_matches(label || words, '[\t\r\n]')
),
distinct_exemplars AS (SELECT label, words AS exemplar_words, tokens, count(*) AS n_rows FROM exemplar_rows GROUP BY ALL),
exemplar_postings AS (SELECT label, exemplar_words, unnest(list_distinct(tokens)) AS word FROM distinct_exemplars),
exemplar_occurrences AS (SELECT label, words AS exemplar_words, unnest(tokens) AS word FROM exemplar_rows),
lexicon_words AS (SELECT DISTINCT word FROM lexicon WHERE word <> '' AND NOT regexp_matches(word, '[\t\r\n]')),
online_labels AS (SELECT DISTINCT label FROM online_types WHERE label <> '' AND NOT regexp_matches(label, '[\t\r\n]')),
obvious_rows AS (SELECT * FROM obvious_words WHERE word <> '' AND NOT regexp_matches(label || word, '[\t\r\n]')),
obvious AS (SELECT word, min(label) AS label FROM obvious_rows GROUP BY word),
lexicon_hits AS (
    SELECT words, count(DISTINCT word) AS n_hits FROM message_words SEMI JOIN lexicon_words USING (word) GROUP BY words
),
review_rows AS (SELECT * FROM reviews WHERE verdict <> '' AND NOT regexp_matches(uin || msgid || verdict, '[\t\r\n]')),
verdicts AS (
    SELECT uin, msgid, verdict FROM review_rows
    QUALIFY row_number() OVER (PARTITION BY uin, msgid ORDER BY reviewed_at DESC, review_id DESC) = 1
)
