-- The top sender's bodies flattened and cut before the forwarded-block marker.
SELECT DISTINCT uuid, split_part(replace(body, chr(10), ' '), '---------------------- Forwarded by', 1) AS text
FROM mail_records WHERE from_addr = (SELECT from_addr FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT uuid) DESC, from_addr LIMIT 1) AND body IS NOT NULL
