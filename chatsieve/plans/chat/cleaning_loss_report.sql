WITH $chat
SELECT log_day, count(*) AS n_lines,
       sum(length(text))::BIGINT AS chars_in,
       sum(length(text) - length(plain))::BIGINT AS chars_emoji,
       sum(length(plain) - length(cleaned))::BIGINT AS chars_other,
       sum(length(cleaned))::BIGINT AS chars_out,
       count(*) FILTER (replace(cleaned, ' ', '') = '') AS n_emptied
FROM cleaned_lines
GROUP BY log_day
