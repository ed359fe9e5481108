WITH $lexical_match,
uses AS (SELECT *, match_rank = 1 AND round(sim, 6) >= 0.5 AS strong FROM pairs LEFT JOIN verdicts USING (uin, msgid))
SELECT label, exemplar_words, count(sim) AS n_pairs, count(*) FILTER (match_rank = 1) AS n_best,
       count(*) FILTER (strong) AS n_strong, count(verdict) FILTER (strong) AS n_judged,
       count(*) FILTER (strong AND verdict = 'CLEAN') AS n_clean, max(sim) AS max_sim
FROM distinct_exemplars JOIN online_labels USING (label) LEFT JOIN uses USING (label, exemplar_words)
GROUP BY label, exemplar_words
