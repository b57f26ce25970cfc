-- Sentences per signed document of the top sender.
WITH m AS (SELECT DISTINCT uuid, body FROM mail_records WHERE from_addr = (SELECT from_addr FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT uuid) DESC, from_addr LIMIT 1) AND body IS NOT NULL),
t AS (SELECT uuid, regexp_extract(body, '(?s)^.*?[ \t\n\x0B\f\r]' || regexp_escape((SELECT min(sign_off) FROM mailbox_owners WHERE address = (SELECT from_addr FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT uuid) DESC, from_addr LIMIT 1))), 0) AS text FROM m),
k AS (SELECT len(list_filter(string_split(regexp_replace(text, '([.!?])[ \t\n\x0B\f\r]+([A-Z])', '\1' || chr(1) || '\2', 'g'), chr(1)),
                   lambda p: regexp_replace(p, '[ \t\n\x0B\f\r]', '', 'g') <> '')) AS k FROM t WHERE text <> '' AND (SELECT min(sign_off) FROM mailbox_owners WHERE address = (SELECT from_addr FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT uuid) DESC, from_addr LIMIT 1)) <> '')
SELECT count(k) AS n_docs, avg(k) AS mean, stddev_pop(k) AS stdev, max(k) AS max, min(k) AS min FROM k
