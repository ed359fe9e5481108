WITH RECURSIVE $inputs,
$segmentation,
corpus AS (
    SELECT 0 AS batch, uin, msgid, words, string_split(words, ' ') AS tokens
    FROM segmented_lines
    WHERE NOT regexp_matches(uin || msgid, '[\r\n]')
),
batches AS (SELECT 0 AS batch, count(*) AS n_rows FROM corpus),
$overlap_scores,
$top_three
SELECT * EXCLUDE (batch) FROM top_three
