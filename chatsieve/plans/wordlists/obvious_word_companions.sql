WITH $inputs,
marks AS (SELECT DISTINCT uin, msgid, words, label FROM message_words JOIN obvious USING (word))
SELECT label, word, n_both, n_label, n_word,
       n_both * (SELECT count(*) FROM distinct_messages) / (n_label * n_word) AS lift
FROM (SELECT label, word, count(*) AS n_both FROM marks JOIN message_words USING (uin, msgid, words) GROUP BY ALL)
JOIN (SELECT label, count(*) AS n_label FROM marks GROUP BY label) USING (label)
JOIN (SELECT word, count(*) AS n_word FROM message_words GROUP BY word) USING (word)
ANTI JOIN lexicon_words USING (word)
ANTI JOIN (SELECT word FROM obvious) USING (word)
WHERE n_both >= 3 AND n_both * (SELECT count(*) FROM distinct_messages) >= 5 * n_label * n_word
