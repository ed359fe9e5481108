WITH $chat
SELECT line_id, log_day, uin, msgid, cleaned FROM cleaned_lines
