WITH $lexical_match,
judged AS (
    SELECT verdict, label AS matched, sim
    FROM distinct_messages JOIN verdicts USING (uin, msgid) LEFT JOIN best USING (uin, msgid, words)
),
thresholds (threshold_pct) AS (FROM generate_series(10, 90, 10)),
$precision_recall
SELECT * FROM precision_recall
