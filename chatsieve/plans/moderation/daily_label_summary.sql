WITH $lexical_match
SELECT first_day AS log_day, label, count(*) AS n_flagged, count(DISTINCT uin) AS n_accounts, avg(sim) AS mean_sim,
       count(*) / any_value(n_messages) AS flagged_share
FROM flagged JOIN (SELECT first_day, count(*) AS n_messages FROM distinct_messages GROUP BY ALL) USING (first_day)
GROUP BY ALL
