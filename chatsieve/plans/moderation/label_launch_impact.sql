WITH $lexical_match,
flagged_then AS (
    SELECT words, label FROM scores
    QUALIFY row_number() OVER (PARTITION BY words ORDER BY round(sim, 6) DESC, n_shared DESC, label, exemplar_words) = 1
        AND round(sim, 6) >= 0.5 AND NOT ends_with(label, '_NEG')
)
SELECT coalesce(flagged.label, '') AS label_now, coalesce(flagged_then.label, '') AS label_then,
       count(*) AS n_messages, count(DISTINCT uin) AS n_accounts
FROM distinct_messages LEFT JOIN flagged USING (uin, msgid, words) LEFT JOIN flagged_then USING (words)
GROUP BY ALL
