-- Word weights for each of the `batches` of `corpus`, and the scores of its texts and of the exemplars' own.
lexicon_tf AS (
    SELECT word, count(*) AS exemplar_tf FROM exemplar_occurrences SEMI JOIN lexicon_words USING (word) GROUP BY word
),
raw_weights AS (
    SELECT batch, word, exemplar_tf, corpus_tf,
           0.6 + 0.4 * (exemplar_tf / (SELECT max(exemplar_tf) FROM lexicon_tf))
                     * log10(greatest(1, (n_rows + 1) // (corpus_tf + 1))) AS weight
    FROM (SELECT batch, word, count(*) AS corpus_tf FROM (SELECT batch, unnest(tokens) AS word FROM corpus) GROUP BY ALL)
    JOIN lexicon_tf USING (word)
    JOIN batches USING (batch)
),
weights AS (SELECT *, weight / min(weight) OVER (PARTITION BY batch) AS unit_weight FROM raw_weights),
text_words AS (
    SELECT batch, words, unnest(list_distinct(tokens)) AS word
    FROM (SELECT batch, words, tokens FROM corpus UNION SELECT batch, words, tokens FROM exemplar_rows, batches)
),
candidates AS (
    SELECT DISTINCT batch, words, label, exemplar_words
    FROM text_words JOIN lexicon_words USING (word) JOIN exemplar_postings USING (word)
),
pair_words AS (
    SELECT batch, words, label, exemplar_words, word, count(*) = 2 AS shared
    FROM (
        SELECT candidates.*, word FROM candidates JOIN text_words USING (batch, words)
        UNION ALL
        SELECT candidates.*, word FROM candidates JOIN exemplar_postings USING (label, exemplar_words)
    )
    GROUP BY ALL
),
scores AS (
    SELECT *, 1 - pow(3, -overlap * ln(n_shared)) AS sim
    FROM (
        SELECT batch, words, label, exemplar_words, count(*) FILTER (shared)::INT AS n_shared,
               sum(coalesce(unit_weight, 1)) FILTER (shared) / sum(coalesce(unit_weight, 1)) AS overlap
        FROM pair_words LEFT JOIN weights USING (batch, word)
        GROUP BY ALL
    )
),
ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY batch, words ORDER BY round(sim, 6) DESC, n_shared DESC, label, exemplar_words
           )::INT AS match_rank
    FROM scores SEMI JOIN online_labels USING (label)
)
