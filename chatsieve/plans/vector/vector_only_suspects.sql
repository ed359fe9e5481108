WITH $lexical_match,
$vector_match
SELECT uin, msgid, words, cosines.label, cosines.sim AS vector_sim, best.label AS lexical_label, best.sim AS lexical_sim
FROM distinct_messages JOIN cosines USING (words) LEFT JOIN best USING (uin, msgid, words)
WHERE slot = 1 AND round(vector_sim, 6) >= 0.85 AND coalesce(round(lexical_sim, 6), 0) < 0.5
  AND cosines.label IN (SELECT label FROM online_labels) AND NOT ends_with(cosines.label, '_NEG')
