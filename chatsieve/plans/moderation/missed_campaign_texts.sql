WITH $lexical_match,
campaigns AS (
    SELECT words, count(DISTINCT uin) AS n_accounts, count(DISTINCT (uin, msgid)) AS n_messages,
           min(sent_at) AS first_sent, max(sent_at) AS last_sent
    FROM message_rows JOIN lexicon_hits USING (words)
    WHERE n_hits >= 2
    GROUP BY words
    HAVING n_accounts >= 2
)
SELECT campaigns.*, label AS nearest_label, sim AS nearest_sim
FROM campaigns LEFT JOIN (SELECT * FROM ranked WHERE match_rank = 1) USING (words)
WHERE sim IS NULL OR round(sim, 6) < 0.5
