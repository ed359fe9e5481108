WITH $lexical_match
SELECT uin, msgid, words, label, exemplar_words, n_shared, overlap, sim, match_rank FROM pairs
