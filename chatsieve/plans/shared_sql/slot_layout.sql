-- The first three `entries` of each subject in columns, with the obvious-word hit.
slots AS (
    SELECT batch, uin, msgid, words,
           coalesce(any_value(label) FILTER (slot = 1), '') AS label_1,
           coalesce(any_value(sim) FILTER (slot = 1), 0) AS sim_1,
           coalesce(any_value(n_shared) FILTER (slot = 1), 0) AS n_shared_1,
           coalesce(any_value(label) FILTER (slot = 2), '') AS label_2,
           coalesce(any_value(sim) FILTER (slot = 2), 0) AS sim_2,
           coalesce(any_value(n_shared) FILTER (slot = 2), 0) AS n_shared_2,
           coalesce(any_value(label) FILTER (slot = 3), '') AS label_3,
           coalesce(any_value(sim) FILTER (slot = 3), 0) AS sim_3,
           coalesce(any_value(n_shared) FILTER (slot = 3), 0) AS n_shared_3
    FROM subjects LEFT JOIN entries USING (batch, uin, msgid, words)
    GROUP BY ALL
),
hits AS (
    SELECT batch, uin, msgid, words, min(word) AS hit_word, arg_min(label, word) AS hit_label
    FROM (
        SELECT *, count(*) OVER (PARTITION BY batch, uin, msgid, words) AS n_obvious
        FROM (SELECT batch, uin, msgid, words, unnest(list_distinct(tokens)) AS word FROM subjects)
        JOIN obvious USING (word)
    )
    JOIN slots USING (batch, uin, msgid, words)
    WHERE n_obvious = 1 OR label = label_1
    GROUP BY ALL
),
top_three AS (
    SELECT batch, uin, msgid, words, coalesce(hit_word, '') AS hit_word, coalesce(hit_label, '') AS hit_label,
           slots.* EXCLUDE (batch, uin, msgid, words)
    FROM slots LEFT JOIN hits USING (batch, uin, msgid, words)
)
