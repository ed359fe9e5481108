WITH $inputs,
$text_vectors
SELECT uin, msgid, words, n_tokens, n_known, vector FROM distinct_messages JOIN text_vectors USING (words)
