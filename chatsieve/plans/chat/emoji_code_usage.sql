WITH $chat
SELECT name, regexp_full_match(name, '$emoji_names') AS listed,
       count(*) AS n_uses, count(DISTINCT line_id) AS n_lines, count(DISTINCT uin) AS n_accounts
FROM (SELECT line_id, uin, unnest(regexp_extract_all(text, '\[([^\[\]]+)\]', 1)) AS name FROM cleaned_lines)
GROUP BY name
