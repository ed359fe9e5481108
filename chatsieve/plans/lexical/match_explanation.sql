WITH $lexical_match,
compared AS (
    SELECT uin, msgid, words, label, exemplar_words, sim,
           list_sort(list_intersect(best.tokens, e.tokens)) AS shared_words,
           list_sort(list_filter(list_distinct(best.tokens), lambda token: token NOT IN e.tokens)) AS message_only,
           list_sort(list_filter(list_distinct(e.tokens), lambda token: token NOT IN best.tokens)) AS exemplar_only
    FROM best JOIN distinct_exemplars AS e USING (label, exemplar_words)
)
SELECT uin, msgid, words, label, exemplar_words, sim, shared_words, message_only, exemplar_only, word AS top_word
FROM (SELECT *, unnest(shared_words) AS word FROM compared) JOIN lexicon_words USING (word) LEFT JOIN weights USING (word)
QUALIFY row_number() OVER (PARTITION BY uin, msgid, words ORDER BY round(coalesce(unit_weight, 1), 6) DESC, word) = 1
