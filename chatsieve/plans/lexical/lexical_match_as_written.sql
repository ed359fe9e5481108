WITH $lexical_match,
$subjects,
subject_postings AS (
    SELECT batch, uin, msgid, words, word, unnest(range(n_copies)) AS copy
    FROM (SELECT * EXCLUDE (tokens), unnest(tokens) AS word FROM subjects) JOIN lexicon_words USING (word)
),
entries AS (
    SELECT batch, uin, msgid, words, label, sim, n_shared,
           row_number() OVER (PARTITION BY batch, uin, msgid, words ORDER BY match_rank) AS slot
    FROM subject_postings JOIN exemplar_occurrences USING (word) JOIN ranked USING (batch, words, label, exemplar_words)
),
$slot_layout
SELECT * EXCLUDE (batch) FROM top_three
