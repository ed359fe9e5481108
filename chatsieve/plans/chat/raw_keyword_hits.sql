WITH $inputs,
$chat
SELECT line_id, uin, msgid, word, label, NOT contains(text, word) AS disguised
FROM cleaned_lines JOIN obvious ON contains(cleaned, word)
