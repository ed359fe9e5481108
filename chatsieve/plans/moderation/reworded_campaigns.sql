WITH RECURSIVE $lexical_match,
weighed AS (
    SELECT words, word, coalesce(unit_weight, 1) AS weight, word IN (FROM lexicon_words) AS listed,
           sum(coalesce(unit_weight, 1)) OVER (PARTITION BY words) AS total
    FROM text_words SEMI JOIN lexicon_hits USING (words) LEFT JOIN weights USING (word)
),
links AS (
    SELECT a.words, b.words AS other
    FROM weighed a JOIN weighed b USING (word)
    WHERE a.words <> b.words
    GROUP BY a.words, b.words, a.total, b.total
    HAVING bool_or(a.listed)
       AND round(1 - pow(3, -sum(a.weight) / (a.total + b.total - sum(a.weight)) * ln(count(*))), 6) >= 0.5
),
reached AS (
    SELECT words, other FROM links
    UNION
    SELECT reached.words, links.other FROM reached JOIN links ON links.words = reached.other
),
members AS (SELECT words, min(other) AS campaign FROM reached GROUP BY words),
sent AS (
    SELECT campaign, words, uin, distinct_messages.first_day, label, count(*) OVER (PARTITION BY words) AS n_sent
    FROM members JOIN distinct_messages USING (words) LEFT JOIN flagged USING (uin, msgid, words)
),
campaigns AS (
    SELECT campaign, first(words ORDER BY n_sent DESC, words) AS campaign_words, count(DISTINCT words) AS n_texts,
           count(*) AS n_messages, count(DISTINCT uin) AS n_accounts, count(label) AS n_flagged,
           min(first_day) AS first_day
    FROM sent GROUP BY campaign
)
SELECT * EXCLUDE (campaign) FROM members JOIN campaigns USING (campaign)
