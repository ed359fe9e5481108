WITH $inputs,
corpus AS (SELECT log_day AS batch, tokens FROM message_rows),
$importance
SELECT batch AS log_day, * EXCLUDE (batch) FROM importance
