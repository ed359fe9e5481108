WITH $inputs,
sizes AS (
    SELECT word,
           coalesce(corpus_tf, 0) + (SELECT count(*) FROM exemplar_occurrences AS e WHERE e.word = l.word) AS n_postings,
           (SELECT count(*) FROM message_words AS m WHERE m.word = l.word) AS n_messages,
           (SELECT count(*) FROM exemplar_postings AS e JOIN online_labels USING (label) WHERE e.word = l.word)
               AS n_exemplars
    FROM lexicon_words AS l LEFT JOIN corpus_counts USING (word)
)
SELECT *, n_messages * n_exemplars AS n_pairs, coalesce(n_pairs / nullif(sum(n_pairs) OVER (), 0), 0) AS pair_share
FROM sizes
