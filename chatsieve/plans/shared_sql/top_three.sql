-- The main match with a different exemplar in each slot.
$subjects,
entries AS (
    SELECT batch, uin, msgid, words, label, sim, n_shared, match_rank AS slot FROM subjects JOIN ranked USING (batch, words)
),
$slot_layout
