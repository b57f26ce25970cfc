-- Flattened, forward-stripped text before the sign-off, white space kept.
WITH m AS (SELECT DISTINCT uuid, body FROM mail_records WHERE from_addr = (SELECT from_addr FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT uuid) DESC, from_addr LIMIT 1) AND body IS NOT NULL),
s AS (SELECT uuid, split_part(replace(body, chr(10), ' '), '---------------------- Forwarded by', 1) AS t FROM m),
c AS (SELECT uuid, regexp_extract(t, '(?s)^(.*?[ \t\n\x0B\f\r])' || regexp_escape((SELECT min(sign_off) FROM mailbox_owners WHERE address = (SELECT from_addr FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT uuid) DESC, from_addr LIMIT 1))), 1) AS text FROM s)
SELECT uuid, text FROM c WHERE text <> '' AND (SELECT min(sign_off) FROM mailbox_owners WHERE address = (SELECT from_addr FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT uuid) DESC, from_addr LIMIT 1)) <> ''
