WITH $inputs,
held AS (SELECT uin, msgid, words, word, verdict AS label FROM message_words LEFT JOIN verdicts USING (uin, msgid)),
-- A word paired with itself stands for that word alone.
together AS (
    SELECT a.word AS word_a, b.word AS word_b, a.label
    FROM held a JOIN held b USING (uin, msgid, words)
    WHERE a.word <= b.word
),
pointing AS (
    SELECT label, word_a, word_b, n_label, n_judged, n_label / n_judged AS precision_rate, n_unjudged
    FROM (SELECT *, count(*) AS n_label FROM together WHERE label <> 'CLEAN' GROUP BY ALL)
    JOIN (
        SELECT word_a, word_b, count(label) AS n_judged, count(*) - count(label) AS n_unjudged
        FROM together GROUP BY ALL
    ) USING (word_a, word_b)
    WHERE n_label >= 5 AND 10 * n_label >= 9 * n_judged
),
alone AS (SELECT * FROM pointing WHERE word_a = word_b)
SELECT * FROM pointing ANTI JOIN alone a USING (label, word_a) ANTI JOIN alone b USING (label, word_b)
