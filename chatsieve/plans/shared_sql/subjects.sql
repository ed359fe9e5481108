-- What the main match reports on: suspicious rows of `corpus` and of the exemplars that are not in service.
subjects AS (
    SELECT batch, uin, msgid, words, tokens, count(*) AS n_copies
    FROM (
        SELECT batch, uin, msgid, words, tokens FROM corpus
        UNION ALL
        SELECT batch, label, '', words, tokens FROM batches, exemplar_rows ANTI JOIN online_labels USING (label)
    )
    WHERE words IN (SELECT words FROM text_words JOIN lexicon_words USING (word))
    GROUP BY ALL
)
