WITH $inputs,
sound AS (
    SELECT log_day, count(*) AS n_sound, count(DISTINCT uin) AS n_accounts,
           count(*) FILTER (epoch_us(sent_at) < epoch_us(log_day::TIMESTAMP)) AS n_late,
           count(*) FILTER (sent_at IS NULL) AS n_untimed
    FROM message_rows
    GROUP BY log_day
),
fresh AS (SELECT first_day AS log_day, count(*) AS n_new FROM distinct_messages GROUP BY first_day),
edited AS (
    SELECT log_day, count(*) AS n_edited
    FROM (
        SELECT log_day FROM (SELECT DISTINCT log_day, uin, msgid FROM message_rows)
        JOIN distinct_messages USING (uin, msgid)
        WHERE first_day <= log_day
        GROUP BY log_day, uin, msgid
        HAVING count(*) > 1
    )
    GROUP BY log_day
)
SELECT log_day, n_rows, n_rows - coalesce(n_sound, 0) AS n_malformed, coalesce(fresh.n_new, 0) AS n_new,
       coalesce(n_sound, 0) - coalesce(fresh.n_new, 0) AS n_repeats, coalesce(n_edited, 0) AS n_edited,
       coalesce(n_late, 0) AS n_late, coalesce(n_untimed, 0) AS n_untimed, coalesce(n_accounts, 0) AS n_accounts
FROM (SELECT log_day, count(*) AS n_rows FROM messages GROUP BY log_day)
LEFT JOIN sound USING (log_day)
LEFT JOIN fresh USING (log_day)
LEFT JOIN edited USING (log_day)
