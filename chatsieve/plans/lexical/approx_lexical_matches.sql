WITH $lexical_match,
sharing_two AS (
    SELECT words, label, exemplar_words, list(word) AS shared
    FROM (SELECT DISTINCT words, word FROM message_words) JOIN exemplar_postings USING (word) JOIN online_labels USING (label)
    GROUP BY ALL
    HAVING count(*) >= 2
),
scored AS (
    SELECT words, label, exemplar_words, len(shared)::INT AS n_shared,
           sum(coalesce(unit_weight, 1)) FILTER (word IN shared) / sum(coalesce(unit_weight, 1)) AS overlap
    FROM (SELECT *, unnest(list_distinct(string_split(words || ' ' || exemplar_words, ' '))) AS word FROM sharing_two)
    LEFT JOIN weights USING (word)
    WHERE word <> ''
    GROUP BY ALL
)
SELECT uin, msgid, words, label, exemplar_words, n_shared, 1 - pow(3, -overlap * ln(n_shared)) AS sim
FROM distinct_messages JOIN scored USING (words)
WHERE round(sim, 6) >= 0.5
