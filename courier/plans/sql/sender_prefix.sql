-- Mail of senders starting with the first 8 characters of the most frequent sender.
SELECT DISTINCT uuid, from_addr, epoch_ms(date_utc_epoch) AS sent_at FROM mail_records
WHERE starts_with(from_addr, left((SELECT from_addr FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT uuid) DESC, from_addr LIMIT 1), 8))
