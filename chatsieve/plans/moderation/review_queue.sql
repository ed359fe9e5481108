WITH $lexical_match,
unjudged AS (
    SELECT label, words, max(sim) AS sim, count(*) AS n_messages, count(DISTINCT uin) AS n_accounts
    FROM flagged
    WHERE words NOT IN (SELECT words FROM distinct_messages JOIN review_rows USING (uin, msgid))
    GROUP BY label, words
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY n_accounts DESC, n_messages DESC, words)::INT AS queue_rank,
       words, sim, n_messages, n_accounts
FROM unjudged
QUALIFY queue_rank <= 20
