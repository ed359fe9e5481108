WITH $inputs,
records AS (
    SELECT 'message' AS source, uin, msgid, words, false AS labelled, tokens FROM message_rows
    UNION ALL
    SELECT 'exemplar', label, '', words, label IN (SELECT label FROM online_labels), tokens FROM exemplar_rows
),
found AS (
    SELECT words, list_sort(list(DISTINCT word)) AS found_words
    FROM (SELECT words, unnest(list_distinct(tokens)) AS word FROM records) JOIN lexicon_words USING (word)
    GROUP BY words
)
SELECT source, uin, msgid, words, labelled, found_words AS lexicon_words FROM records JOIN found USING (words)
