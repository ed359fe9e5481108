WITH $lexical_match,
numbers AS (SELECT * FROM message_words WHERE regexp_full_match(word, '[0-9]{5,}')),
by_label AS (SELECT word, label, count(*) AS n FROM numbers JOIN flagged USING (uin, msgid, words) GROUP BY ALL),
advertised AS (
    SELECT word, first(label ORDER BY n DESC, label) AS main_label, sum(n)::BIGINT AS n_flagged
    FROM by_label
    GROUP BY word
)
SELECT word AS number, main_label, n_flagged,
       count(*) AS n_messages, count(DISTINCT uin) AS n_accounts, min(first_day) AS first_day
FROM advertised JOIN numbers USING (word)
WHERE n_flagged >= 2
GROUP BY ALL
