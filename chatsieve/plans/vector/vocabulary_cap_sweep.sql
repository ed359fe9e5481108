WITH $inputs,
caps AS (SELECT unnest([100, 300, 1000, 3000, 10000, 30000]) AS cap),
vocabularies AS (SELECT cap, word FROM caps JOIN corpus_counts ON corpus_tf < cap SEMI JOIN exemplar_postings USING (word)),
sharing AS (SELECT * FROM vocabularies JOIN message_words USING (word) JOIN exemplar_postings USING (word))
SELECT cap, count(DISTINCT word) AS n_words,
       count(DISTINCT (uin, msgid, words)) FILTER (word IS NOT NULL) AS n_messages,
       count(DISTINCT (label, exemplar_words)) FILTER (word IS NOT NULL) AS n_exemplars,
       count(DISTINCT (uin, msgid, words, label, exemplar_words)) FILTER (word IS NOT NULL) AS n_pairs
FROM caps LEFT JOIN sharing USING (cap)
GROUP BY cap
