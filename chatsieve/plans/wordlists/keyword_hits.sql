WITH $inputs
SELECT uin, msgid, words, word, label, count(*)::INT AS n_occurrences, min(place)::INT AS first_position,
       words IN (SELECT words FROM lexicon_hits) AS reaches_matching
FROM (SELECT uin, msgid, words, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM distinct_messages)
JOIN obvious USING (word)
GROUP BY uin, msgid, words, word, label
