WITH RECURSIVE $inputs,
sent AS (
    SELECT uin, words FROM (SELECT DISTINCT uin, words FROM distinct_messages JOIN lexicon_hits USING (words) WHERE n_hits >= 3)
    QUALIFY count(*) OVER (PARTITION BY words) >= 2
),
links AS MATERIALIZED (SELECT DISTINCT one.uin, two.uin AS other FROM sent AS one JOIN sent AS two USING (words)),
reachable AS (
    SELECT uin, other FROM links
    UNION
    SELECT reachable.uin, links.other FROM reachable JOIN links ON links.uin = reachable.other
),
members AS (SELECT uin, min(other) AS ring_id, count(*) AS ring_size FROM reachable GROUP BY uin)
SELECT uin, ring_id, ring_size, n_texts
FROM members
JOIN (SELECT ring_id, count(DISTINCT words) AS n_texts FROM members JOIN sent USING (uin) GROUP BY ALL) USING (ring_id)
