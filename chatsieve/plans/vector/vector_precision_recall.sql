WITH $inputs,
$vector_match,
judged AS (
    SELECT verdict, label AS matched, sim
    FROM distinct_messages JOIN verdicts USING (uin, msgid) LEFT JOIN (FROM cosines WHERE slot = 1) USING (words)
),
thresholds (threshold_pct) AS (FROM generate_series(50, 95, 5)),
$precision_recall
SELECT * FROM precision_recall
