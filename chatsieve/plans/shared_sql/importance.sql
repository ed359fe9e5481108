-- Keyword importance for each batch of `corpus`.
label_counts AS (
    SELECT label, word, count(*) AS exemplar_tf, max(count(*)) OVER (PARTITION BY label) AS largest_tf
    FROM exemplar_occurrences
    GROUP BY label, word
),
importance AS (
    SELECT batch, label, word, exemplar_tf, coalesce(tf, 0) AS corpus_tf,
           CASE WHEN corpus_tf > n_rows THEN '-Infinity'::DOUBLE
                ELSE round((0.5 + 0.5 * exemplar_tf / largest_tf) * log10((n_rows + 1) // (corpus_tf + 1)), 4)
           END AS weight
    FROM label_counts
    CROSS JOIN (SELECT batch, count(*) AS n_rows FROM corpus GROUP BY batch)
    LEFT JOIN (
        SELECT batch, word, count(*) AS tf FROM (SELECT batch, unnest(tokens) AS word FROM corpus) GROUP BY ALL
    ) USING (batch, word)
)
