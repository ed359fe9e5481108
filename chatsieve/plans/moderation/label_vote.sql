WITH $lexical_match,
tallies AS (
    SELECT uin, msgid, words, label, sum(sim) AS vote_sim, count(*)::INT AS n_votes, min(match_rank) AS best_rank
    FROM pairs
    WHERE match_rank <= 3 AND n_shared >= 2
    GROUP BY ALL
)
SELECT * EXCLUDE (best_rank), sum(n_votes) OVER (PARTITION BY uin, msgid, words)::INT AS n_voters
FROM tallies
QUALIFY row_number() OVER (PARTITION BY uin, msgid, words ORDER BY round(vote_sim, 6) DESC, best_rank) = 1
