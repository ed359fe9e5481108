-- Cosines between message texts and the exemplars that share a word under the frequency cap.
$text_vectors,
vocabulary AS (SELECT word FROM corpus_counts SEMI JOIN exemplar_postings USING (word) WHERE corpus_tf < 30000),
index_words AS (SELECT DISTINCT words, word FROM message_words JOIN vocabulary USING (word)),
cosines AS (
    SELECT pair.*, list_cosine_similarity(ours.vector, theirs.vector) AS sim,
           row_number() OVER (PARTITION BY pair.words ORDER BY round(sim, 6) DESC, label, exemplar_words) AS slot
    FROM (
        SELECT words, label, exemplar_words, count(*)::INT AS n_index_words
        FROM index_words JOIN exemplar_postings USING (word)
        GROUP BY ALL
    ) AS pair
    JOIN directions AS ours ON ours.words = pair.words
    JOIN directions AS theirs ON theirs.words = pair.exemplar_words
)
