WITH $inputs
SELECT 'lexicon_not_in_messages' AS problem, word AS item FROM lexicon_words ANTI JOIN corpus_counts USING (word)
UNION
SELECT 'lexicon_not_in_exemplars', word FROM lexicon_words ANTI JOIN exemplar_postings USING (word)
UNION
SELECT 'obvious_not_in_lexicon', word FROM obvious ANTI JOIN lexicon_words USING (word)
UNION
SELECT 'obvious_many_labels', word FROM obvious_rows GROUP BY word HAVING count(DISTINCT label) > 1
UNION
SELECT 'label_not_online', label
FROM (SELECT label FROM exemplar_rows UNION SELECT label FROM obvious_rows) ANTI JOIN online_labels USING (label)
UNION
SELECT 'online_without_exemplars', label FROM online_labels ANTI JOIN exemplar_rows USING (label)
UNION
SELECT 'exemplar_unreachable', words FROM exemplar_rows
WHERE words NOT IN (SELECT exemplar_words FROM exemplar_postings JOIN lexicon_words USING (word))
UNION
SELECT 'exemplar_many_labels', words FROM exemplar_rows GROUP BY words HAVING count(DISTINCT label) > 1
