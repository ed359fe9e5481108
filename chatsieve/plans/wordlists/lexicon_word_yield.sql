WITH $lexical_match,
held AS (SELECT word, count(*) AS n FROM message_words GROUP BY word),
held_by_flagged AS (
    SELECT word, count(*) AS n FROM message_words SEMI JOIN flagged USING (uin, msgid, words) GROUP BY word
),
sole AS (
    SELECT word, count(*) AS n
    FROM (
        SELECT min(word) AS word
        FROM flagged
        JOIN message_words USING (uin, msgid, words)
        JOIN exemplar_postings USING (label, exemplar_words, word)
        JOIN lexicon_words USING (word)
        GROUP BY uin, msgid, words
        HAVING count(*) = 1
    )
    GROUP BY word
)
SELECT word, coalesce(held.n, 0) AS n_messages, coalesce(held_by_flagged.n, 0) AS n_flagged,
       coalesce(sole.n, 0) AS n_sole, n_flagged / held.n AS flagged_share
FROM lexicon_words LEFT JOIN held USING (word) LEFT JOIN held_by_flagged USING (word) LEFT JOIN sole USING (word)
