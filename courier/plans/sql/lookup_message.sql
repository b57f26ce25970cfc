-- The record with the smallest uuid.
SELECT DISTINCT uuid, message_id, from_addr, subject, date_utc_epoch, body FROM mail_records
WHERE uuid = (SELECT min(uuid) FROM mail_records)
