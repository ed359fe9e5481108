WITH $inputs
SELECT word, count(*) AS corpus_tf, count(DISTINCT log_day)::INT AS n_days,
       min(log_day) AS first_day, max(log_day) AS last_day
FROM (SELECT log_day, unnest(tokens) AS word FROM message_rows)
GROUP BY word
