WITH $lexical_match,
$top_three
SELECT * EXCLUDE (batch) FROM top_three SEMI JOIN distinct_messages USING (uin, msgid, words)
