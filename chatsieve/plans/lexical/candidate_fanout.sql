WITH $lexical_match,
fanouts AS (
    SELECT words, count(label) AS n_candidates
    FROM distinct_messages LEFT JOIN ranked USING (words)
    GROUP BY uin, msgid, words
)
SELECT n_candidates, count(*) AS n_messages, count(n_hits) AS n_with_lexicon,
       sum(count(*)) OVER (ORDER BY n_candidates) / sum(count(*)) OVER () AS cumulative_share
FROM fanouts LEFT JOIN lexicon_hits USING (words)
GROUP BY n_candidates
