-- The usable word vectors, and the mean vector of every message and exemplar text.
word_vectors AS (
    SELECT word, vec::DOUBLE[] AS vec FROM pretrained_vectors
    WHERE len(vec) = 32 AND len(list_filter(vec, lambda value: isfinite(value))) = 32
),
all_texts AS (SELECT words, tokens FROM message_rows UNION SELECT words, tokens FROM exemplar_rows),
text_sums AS (
    SELECT words, max(n_known) AS n_known, list(total ORDER BY place) AS totals
    FROM (
        SELECT words, place, count(*) AS n_known, sum(vec[place]) AS total
        FROM (SELECT words, unnest(tokens) AS word FROM all_texts)
        JOIN word_vectors USING (word)
        CROSS JOIN generate_series(1, 32) AS places (place)
        GROUP BY ALL
    )
    GROUP BY words
),
text_vectors AS (
    SELECT words, len(tokens)::INT AS n_tokens, coalesce(n_known, 0)::INT AS n_known,
           coalesce(list_transform(totals, lambda total: total / len(tokens)), repeat([0::DOUBLE], 32)) AS vector
    FROM all_texts LEFT JOIN text_sums USING (words)
),
directions AS (SELECT words, vector FROM text_vectors WHERE list_dot_product(vector, vector) > 0)
