WITH $inputs,
$vector_match
SELECT uin, msgid, words, label, exemplar_words, sim
FROM distinct_messages JOIN cosines USING (words)
WHERE slot = 1 AND round(sim, 6) >= 0.85 AND NOT ends_with(label, '_NEG')
