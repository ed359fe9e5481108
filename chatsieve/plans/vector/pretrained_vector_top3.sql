WITH $inputs,
$vector_match
SELECT uin, msgid, words, $vector_slots
FROM distinct_messages SEMI JOIN index_words USING (words) LEFT JOIN cosines USING (words)
GROUP BY ALL
