WITH $inputs,
strikes AS (
    SELECT uin, msgid, min(sent_at) AS struck_at
    FROM (SELECT *, unnest(tokens) AS word FROM message_rows WHERE sent_at IS NOT NULL)
    JOIN obvious USING (word)
    GROUP BY ALL
),
spaced AS (
    SELECT *, count(*) OVER (PARTITION BY uin) AS n_strikes,
           epoch_us(struck_at) - lag(epoch_us(struck_at), 2) OVER (PARTITION BY uin ORDER BY struck_at, msgid) AS took
    FROM strikes
)
SELECT uin, struck_at AS alert_at, msgid, n_strikes
FROM spaced
WHERE took <= 86400000000
QUALIFY row_number() OVER (PARTITION BY uin ORDER BY struck_at, msgid) = 1
