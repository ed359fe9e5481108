-- Chat lines split into fields, and the three-field lines cleaned.
line_fields AS (
    SELECT line_id, log_day, if(rtrim(line, chr(9)) = '', [], string_split(rtrim(line, chr(9)), chr(9))) AS fields
    FROM chat_lines
),
cleaned_lines AS (
    SELECT line_id, log_day, fields[1] AS uin, fields[2] AS msgid, fields[3] AS text,
           regexp_replace(fields[3], '\[($emoji_names)\]', '', 'g') AS plain,
           regexp_replace(plain, '[^0-9 ,\x{4E00}-\x{9FA5}]', '', 'g') AS cleaned
    FROM line_fields
    WHERE len(fields) = 3
)
