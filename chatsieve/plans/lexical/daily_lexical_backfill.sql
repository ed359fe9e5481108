WITH $inputs,
corpus AS (SELECT log_day AS batch, uin, msgid, words, tokens FROM message_rows),
batches AS (SELECT batch, count(*) AS n_rows FROM corpus GROUP BY batch),
$overlap_scores,
$top_three
SELECT batch AS log_day, * EXCLUDE (batch) FROM top_three
