WITH messages AS (SELECT * FROM main.messages UNION ALL BY NAME SELECT * FROM message_edits),
$lexical_match,
timed_rows AS (SELECT * FROM message_rows WHERE sent_at IS NOT NULL),
first_flagged AS (
    SELECT uin, msgid, words, label, sent_at AS flagged_at
    FROM timed_rows JOIN flagged USING (uin, msgid, words)
    QUALIFY row_number() OVER (PARTITION BY uin, msgid ORDER BY sent_at, words) = 1
),
first_unflagged AS (
    SELECT uin, msgid, min(sent_at) AS unflagged_at
    FROM timed_rows ANTI JOIN flagged USING (uin, msgid, words)
    GROUP BY ALL
)
SELECT *, unflagged_at < flagged_at AS slipped_in FROM first_flagged JOIN first_unflagged USING (uin, msgid)
