WITH $inputs
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, label,
       count(DISTINCT (uin, msgid, words)) AS n_messages, count(DISTINCT uin) AS n_accounts
FROM (SELECT *, unnest(tokens) AS word FROM message_rows WHERE sent_at IS NOT NULL)
JOIN obvious USING (word)
GROUP BY ALL
