WITH $inputs
SELECT word, source, uin, msgid, words, count(*) AS n_postings
FROM (
    SELECT unnest(tokens) AS word, 'message' AS source, uin, msgid, words FROM message_rows
    UNION ALL
    SELECT word, 'exemplar', label, '', exemplar_words FROM exemplar_occurrences
)
JOIN lexicon_words USING (word)
GROUP BY ALL
