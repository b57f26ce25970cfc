-- The ten earliest records by sending time, ties by uuid.
WITH m AS (SELECT DISTINCT uuid, date_utc_epoch FROM mail_records)
SELECT row_number() OVER (ORDER BY date_utc_epoch, uuid)::INTEGER AS rank, uuid, epoch_ms(date_utc_epoch) AS sent_at
FROM m ORDER BY date_utc_epoch, uuid LIMIT 10
