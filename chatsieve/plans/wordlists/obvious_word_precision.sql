WITH $inputs,
judged AS (SELECT word, verdict FROM message_words JOIN verdicts USING (uin, msgid))
SELECT word, label, count(verdict) AS n_judged, count(*) FILTER (verdict = label) AS n_confirmed,
       count(*) FILTER (verdict = 'CLEAN') AS n_clean, n_confirmed / nullif(n_judged, 0) AS precision_rate
FROM obvious LEFT JOIN judged USING (word)
GROUP BY word, label
