WITH $chat
SELECT line_id, log_day, len(fields)::INT AS n_fields, len(fields) = 3 AS accepted, uin, msgid, text
FROM line_fields LEFT JOIN cleaned_lines USING (line_id, log_day)
