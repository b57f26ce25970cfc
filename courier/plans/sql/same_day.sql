-- Mail sent on 2001-10-15 (UTC).
SELECT DISTINCT uuid, epoch_ms(date_utc_epoch) AS sent_at FROM mail_records
WHERE epoch_ms(date_utc_epoch)::DATE = DATE '2001-10-15'
