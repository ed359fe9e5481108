coalesce(any_value(sim) FILTER (slot = 1), 0) AS sim_1, coalesce(any_value(label) FILTER (slot = 1), '') AS label_1,
coalesce(any_value(sim) FILTER (slot = 2), 0) AS sim_2, coalesce(any_value(label) FILTER (slot = 2), '') AS label_2,
coalesce(any_value(sim) FILTER (slot = 3), 0) AS sim_3, coalesce(any_value(label) FILTER (slot = 3), '') AS label_3
