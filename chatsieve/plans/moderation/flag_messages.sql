WITH $lexical_match
SELECT best.uin, best.msgid, best.words, best.label, best.sim, NOT ends_with(best.label, '_NEG') AS flagged,
       arg_min(rival.label, rival.match_rank) AS rival_label, arg_min(rival.sim, rival.match_rank) AS rival_sim
FROM best LEFT JOIN ranked AS rival ON rival.words = best.words AND rival.label <> best.label
WHERE round(best.sim, 6) >= 0.5
GROUP BY ALL
