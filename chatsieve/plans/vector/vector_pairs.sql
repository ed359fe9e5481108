WITH $inputs,
$vector_match
SELECT uin, msgid, words, label, exemplar_words, sim, n_index_words
FROM distinct_messages JOIN cosines USING (words)
WHERE round(sim, 6) >= 0.8
