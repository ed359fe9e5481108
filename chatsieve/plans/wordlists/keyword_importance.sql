WITH $inputs,
corpus AS (SELECT 0 AS batch, tokens FROM message_rows),
$importance
SELECT * EXCLUDE (batch) FROM importance
