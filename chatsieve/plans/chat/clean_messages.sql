WITH $chat
SELECT uin, msgid, cleaned FROM cleaned_lines
