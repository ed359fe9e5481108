WITH $lexical_match
SELECT word, exemplar_tf, corpus_tf, weight, unit_weight FROM weights
