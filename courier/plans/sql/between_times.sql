-- Mail sent strictly inside October 2001 (UTC).
SELECT DISTINCT uuid, epoch_ms(date_utc_epoch) AS sent_at FROM mail_records
WHERE date_utc_epoch > epoch_ms(TIMESTAMP '2001-10-01 00:00:00') AND date_utc_epoch < epoch_ms(TIMESTAMP '2001-11-01 00:00:00')
