-- The top sender's bodies through the first white-space-preceded sign-off.
WITH m AS (SELECT DISTINCT uuid, body FROM mail_records WHERE from_addr = (SELECT from_addr FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT uuid) DESC, from_addr LIMIT 1) AND body IS NOT NULL),
t AS (SELECT uuid, regexp_extract(body, '(?s)^.*?[ \t\n\x0B\f\r]' || regexp_escape((SELECT min(sign_off) FROM mailbox_owners WHERE address = (SELECT from_addr FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT uuid) DESC, from_addr LIMIT 1))), 0) AS text FROM m)
SELECT uuid, text FROM t WHERE text <> '' AND (SELECT min(sign_off) FROM mailbox_owners WHERE address = (SELECT from_addr FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT uuid) DESC, from_addr LIMIT 1)) <> ''
