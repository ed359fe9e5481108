WITH $lexical_match,
judged AS (
    SELECT words, verdict, make_timestamp(epoch_us(reviewed_at))::DATE AS added_on, label
    FROM distinct_messages JOIN review_rows USING (uin, msgid) LEFT JOIN flagged USING (uin, msgid, words)
    QUALIFY row_number() OVER (PARTITION BY words ORDER BY reviewed_at DESC, review_id DESC) = 1
),
additions AS (
    SELECT verdict AS label, words, 'missed' AS origin, added_on FROM judged
    WHERE verdict <> 'CLEAN' AND judged.label IS DISTINCT FROM verdict
    UNION ALL
    SELECT label || '_NEG', words, 'false_alarm', added_on FROM judged WHERE verdict = 'CLEAN' AND label IS NOT NULL
)
SELECT label, words, 'existing' AS origin, min(added_on) AS added_on FROM exemplar_rows GROUP BY label, words
UNION ALL
SELECT * FROM additions ANTI JOIN exemplar_rows USING (label, words)
