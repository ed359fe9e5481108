WITH $inputs,
hits AS (
    SELECT uin, msgid, sent_at, word
    FROM (SELECT *, unnest(tokens) AS word FROM message_rows WHERE sent_at IS NOT NULL)
    JOIN lexicon_words USING (word)
),
pauses AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY uin ORDER BY sent_at) AS pause
    FROM (SELECT DISTINCT uin, sent_at FROM hits)
),
numbered AS (SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY uin ORDER BY sent_at) AS burst FROM pauses)
SELECT uin, min(sent_at) AS burst_start, max(sent_at) AS burst_end,
       count(DISTINCT (msgid, sent_at)) AS n_events, count(DISTINCT word)::INT AS n_words
FROM hits JOIN numbered USING (uin, sent_at)
GROUP BY uin, burst
HAVING n_events >= 3
