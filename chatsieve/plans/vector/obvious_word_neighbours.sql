WITH $inputs,
$text_vectors,
usable AS (SELECT * FROM word_vectors WHERE list_dot_product(vec, vec) > 0),
unlisted AS (
    SELECT word AS neighbour, vec AS other, corpus_tf
    FROM usable JOIN corpus_counts USING (word) ANTI JOIN lexicon_words USING (word) ANTI JOIN obvious USING (word)
),
compared AS (SELECT *, list_cosine_similarity(vec, other) AS sim FROM obvious JOIN usable USING (word), unlisted)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY round(sim, 6) DESC, neighbour)::INT AS neighbour_rank,
       neighbour, sim, corpus_tf
FROM compared
QUALIFY neighbour_rank <= 10
