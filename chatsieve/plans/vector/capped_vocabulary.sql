WITH $inputs
SELECT word, count(*) AS exemplar_tf, count(DISTINCT label)::INT AS n_labels,
       coalesce(max(corpus_tf), 0) AS corpus_tf, coalesce(max(corpus_tf) < 30000, false) AS kept
FROM exemplar_occurrences LEFT JOIN corpus_counts USING (word)
GROUP BY word
