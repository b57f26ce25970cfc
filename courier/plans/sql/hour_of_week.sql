-- Distinct uuids per UTC weekday name and hour.
SELECT dayname(epoch_ms(date_utc_epoch)) AS weekday, hour(epoch_ms(date_utc_epoch))::INTEGER AS hour,
       count(DISTINCT uuid) AS n
FROM mail_records GROUP BY 1, 2
