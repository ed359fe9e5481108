WITH $inputs,
corpus AS (SELECT log_day AS batch, uin, msgid, words, tokens FROM message_rows),
batches AS (SELECT batch, count(*) AS n_rows FROM corpus GROUP BY batch),
$overlap_scores,
current_versions AS (
    SELECT uin, msgid, words, log_day AS batch FROM message_rows
    QUALIFY row_number() OVER (PARTITION BY uin, msgid ORDER BY sent_at DESC NULLS LAST, log_day DESC, words DESC) = 1
)
SELECT uin, msgid, words, batch AS log_day,
       coalesce(label, '') AS label, coalesce(sim, 0) AS sim, coalesce(n_shared, 0) AS n_shared
FROM current_versions
SEMI JOIN lexicon_hits USING (words)
LEFT JOIN (SELECT * FROM ranked WHERE match_rank = 1) USING (batch, words)
