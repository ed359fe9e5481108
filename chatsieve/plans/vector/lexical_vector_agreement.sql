WITH $lexical_match,
$vector_match
SELECT coalesce(best.label, '') AS lexical_label, coalesce(nearest.label, '') AS vector_label, count(*) AS n_messages,
       avg(coalesce(best.sim, 0)) AS mean_lexical_sim, avg(coalesce(nearest.sim, 0)) AS mean_vector_sim
FROM distinct_messages
LEFT JOIN best USING (uin, msgid, words)
LEFT JOIN (SELECT * FROM cosines WHERE slot = 1) AS nearest USING (words)
GROUP BY ALL
