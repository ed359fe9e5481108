WITH $inputs,
sizes AS (SELECT first_day AS day, count(*) AS n FROM distinct_messages GROUP BY ALL),
uses AS (SELECT first_day AS day, word, count(*) AS n FROM message_words GROUP BY ALL)
SELECT today.day AS log_day, today.word, today.n AS n_today, coalesce(earlier.n, 0) AS n_before,
       ((n_today + 1) * (all_earlier.n + 1)) / ((n_before + 1) * (all_today.n + 1)) AS ratio,
       today.word IN (SELECT word FROM lexicon_words) AS in_lexicon
FROM uses AS today
JOIN sizes AS all_today ON all_today.day = today.day
JOIN sizes AS all_earlier ON all_earlier.day = today.day - 1
LEFT JOIN uses AS earlier ON earlier.day = today.day - 1 AND earlier.word = today.word
WHERE n_today >= 5 AND ratio >= 3
