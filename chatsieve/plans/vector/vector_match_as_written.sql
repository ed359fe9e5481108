WITH $inputs,
$text_vectors,
vocabulary AS (SELECT word FROM corpus_counts WHERE corpus_tf < 30000 AND word IN (SELECT words FROM exemplar_rows)),
uses AS MATERIALIZED (
    SELECT *, row_number() OVER () AS use_id
    FROM (SELECT uin, msgid, words, unnest(tokens) AS word FROM message_rows) JOIN vocabulary USING (word)
),
entries AS (
    SELECT *
    FROM (
        SELECT use_id, false AS blank, label, exemplar_words, list_cosine_similarity(ours.vector, theirs.vector) AS sim
        FROM uses
        JOIN exemplar_occurrences USING (word)
        JOIN directions AS ours USING (words)
        JOIN directions AS theirs ON theirs.words = exemplar_words
        UNION ALL
        SELECT use_id, true, '', '', 0 FROM uses, range(3)
    )
    -- Blanks only fill up a use's three entries; they compete with real ones in the merge below.
    QUALIFY row_number() OVER (PARTITION BY use_id ORDER BY blank, round(sim, 6) DESC, label, exemplar_words) <= 3
)
SELECT uin, msgid, words, $vector_slots
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY uin, msgid, words ORDER BY round(sim, 6) DESC, blank, label, exemplar_words
           ) AS slot
    FROM entries JOIN uses USING (use_id)
)
GROUP BY ALL
