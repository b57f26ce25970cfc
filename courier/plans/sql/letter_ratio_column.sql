-- Letter ratio of mail whose sender starts with the top sender's first 8 characters.
SELECT uuid, from_addr, CASE WHEN length(regexp_replace(body, '[ \t\n\x0B\f\r]', '', 'g')) > 0
       THEN len(regexp_extract_all(body, '\p{L}')) / length(regexp_replace(body, '[ \t\n\x0B\f\r]', '', 'g')) END AS ratio
FROM (SELECT DISTINCT uuid, from_addr, body FROM mail_records WHERE starts_with(from_addr, left((SELECT from_addr FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT uuid) DESC, from_addr LIMIT 1), 8)))
