WITH $lexical_match
SELECT own.label, own.exemplar_words AS words, other.label AS nearest_label, other.exemplar_words AS nearest_words,
       sim, other.label = own.label AS agrees
FROM distinct_exemplars AS own
LEFT JOIN scores AS other
    ON other.words = own.exemplar_words AND (other.label <> own.label OR other.exemplar_words <> own.exemplar_words)
QUALIFY row_number() OVER (
    PARTITION BY own.label, own.exemplar_words ORDER BY round(sim, 6) DESC, n_shared DESC, other.label, other.exemplar_words
) = 1
