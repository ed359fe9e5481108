WITH $lexical_match,
newest AS (
    SELECT label, words AS exemplar_words FROM exemplar_rows
    GROUP BY ALL
    HAVING bool_and(coalesce(added_on = (SELECT max(added_on) FROM exemplar_rows), false))
),
former AS (
    SELECT words, arg_min(label, match_rank) AS old_label, arg_min(sim, match_rank) AS old_sim
    FROM ranked ANTI JOIN newest USING (label, exemplar_words)
    GROUP BY words
)
SELECT uin, msgid, words, label, exemplar_words, sim, old_label, old_sim
FROM best SEMI JOIN newest USING (label, exemplar_words) LEFT JOIN former USING (words)
