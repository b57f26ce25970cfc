-- Daily counts on Mondays with ISO week labels.
WITH d AS (SELECT DISTINCT uuid, epoch_ms(date_utc_epoch)::DATE AS day FROM mail_records)
SELECT day, isoyear(day)::INTEGER AS iso_year, week(day)::INTEGER AS iso_week, count(*) AS n
FROM d WHERE isodow(day) = 1 GROUP BY day
