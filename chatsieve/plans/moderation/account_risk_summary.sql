WITH $lexical_match,
main_labels AS (
    SELECT uin, label AS main_label FROM flagged
    GROUP BY uin, label
    QUALIFY row_number() OVER (PARTITION BY uin ORDER BY count(*) DESC, label) = 1
)
SELECT uin, n_messages, count(*) AS n_flagged, count(*) / n_messages AS flagged_share, main_label,
       max(sim) AS max_sim, min(first_day) AS first_day
FROM flagged
JOIN main_labels USING (uin)
JOIN (SELECT uin, count(*) AS n_messages FROM distinct_messages GROUP BY uin) USING (uin)
GROUP BY uin, n_messages, main_label
