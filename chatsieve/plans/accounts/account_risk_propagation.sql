WITH RECURSIVE $inputs,
sent AS MATERIALIZED (
    SELECT DISTINCT uin, words, uin IN (SELECT uin FROM verdicts WHERE verdict <> 'CLEAN') AS confirmed
    FROM distinct_messages JOIN lexicon_hits USING (words)
    WHERE n_hits >= 2
),
risks AS (
    SELECT DISTINCT 0 AS step, uin, confirmed::DOUBLE AS risk FROM sent
    UNION ALL
    SELECT step + 1, uin, 0.15 * confirmed::DOUBLE + 0.85 * avg(score)
    FROM (SELECT step, uin, confirmed, avg(risk) OVER (PARTITION BY words) AS score FROM risks JOIN sent USING (uin))
    WHERE step < 10
    GROUP BY step, uin, confirmed
)
SELECT uin, count(*) AS n_texts, confirmed, risk FROM risks JOIN sent USING (uin) WHERE step = 10 GROUP BY ALL
