-- Hour-of-week profile ranked busiest first, then Monday to Sunday, then hour.
WITH h AS (
  SELECT dayname(epoch_ms(date_utc_epoch)) AS weekday, isodow(epoch_ms(date_utc_epoch)) AS dow,
         hour(epoch_ms(date_utc_epoch))::INTEGER AS hour, count(DISTINCT uuid) AS n
  FROM mail_records GROUP BY 1, 2, 3
)
SELECT row_number() OVER (ORDER BY n DESC, dow, hour)::INTEGER AS rank, weekday, hour, n FROM h
