WITH RECURSIVE $segmentation,
marked AS (
    SELECT *, regexp_full_match(token, '[\x{4E00}-\x{9FA5}]') AND token NOT IN (SELECT word FROM dictionary) AS stray
    FROM walk
    WHERE token <> ' '
),
runs AS (
    SELECT line_id, string_agg(token, '' ORDER BY place) AS word
    FROM (SELECT *, count(*) FILTER (NOT stray) OVER (PARTITION BY line_id ORDER BY place) AS run FROM marked)
    WHERE stray
    GROUP BY line_id, run
    HAVING count(*) >= 2
)
SELECT word, count(*) AS n_uses, count(DISTINCT uin) AS n_accounts, min(log_day) AS first_day
FROM runs JOIN cleaned_lines USING (line_id)
GROUP BY word
HAVING n_accounts >= 2
