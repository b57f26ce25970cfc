-- Mail of the most frequent sender, exact match.
SELECT DISTINCT uuid, epoch_ms(date_utc_epoch) AS sent_at, body FROM mail_records
WHERE from_addr = (SELECT from_addr FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT uuid) DESC, from_addr LIMIT 1)
