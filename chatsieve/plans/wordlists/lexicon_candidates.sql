WITH $inputs,
corpus AS (SELECT 0 AS batch, tokens FROM message_rows),
$importance,
gains AS (SELECT word, count(*) AS gain FROM message_words ANTI JOIN lexicon_hits USING (words) GROUP BY word)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY weight DESC, exemplar_tf DESC, word)::INT AS candidate_rank,
       word, exemplar_tf, corpus_tf, weight, coalesce(gain, 0) AS n_new_messages
FROM importance ANTI JOIN lexicon_words USING (word) LEFT JOIN gains USING (word)
WHERE NOT ends_with(label, '_NEG') AND corpus_tf >= 1 AND weight > 0
QUALIFY candidate_rank <= 30
