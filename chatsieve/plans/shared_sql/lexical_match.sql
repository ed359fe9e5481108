-- The lexical match of all messages as one batch.
$inputs,
corpus AS (SELECT 0 AS batch, uin, msgid, words, tokens FROM message_rows),
batches AS (SELECT 0 AS batch, count(*) AS n_rows FROM corpus),
$overlap_scores,
pairs AS (SELECT * EXCLUDE (batch, n_rows) FROM distinct_messages JOIN ranked USING (words)),
best AS (SELECT * FROM pairs WHERE match_rank = 1),
flagged AS (SELECT * FROM best WHERE round(sim, 6) >= 0.5 AND NOT ends_with(label, '_NEG'))
