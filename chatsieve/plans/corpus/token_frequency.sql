WITH $inputs
SELECT word, corpus_tf, count(*) AS n_rows, word IN (SELECT word FROM lexicon_words) AS in_lexicon
FROM (SELECT unnest(list_distinct(tokens)) AS word FROM message_rows) JOIN corpus_counts USING (word)
GROUP BY word, corpus_tf
