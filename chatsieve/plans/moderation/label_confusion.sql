WITH $lexical_match,
counts AS (
    SELECT verdict, coalesce(label, '') AS label, count(*) AS n_messages
    FROM distinct_messages JOIN verdicts USING (uin, msgid) LEFT JOIN flagged USING (uin, msgid, words)
    GROUP BY ALL
)
SELECT *, n_messages / sum(n_messages) OVER (PARTITION BY verdict) AS verdict_share FROM counts
