-- Every date's count as a share of the busiest date of its weekday.
WITH d AS (SELECT DISTINCT uuid, epoch_ms(date_utc_epoch)::DATE AS day FROM mail_records),
s AS (SELECT day, dayname(day) AS weekday, count(*) AS n FROM d GROUP BY day)
SELECT day, weekday, isoyear(day)::INTEGER AS iso_year, week(day)::INTEGER AS iso_week, n,
       100.0 * n / max(n) OVER (PARTITION BY weekday) AS pct,
       floor(100.0 * n / max(n) OVER (PARTITION BY weekday))::INTEGER AS pct_int
FROM s
