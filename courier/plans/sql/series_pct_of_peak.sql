-- The Monday series as a percentage of its busiest Monday.
WITH d AS (SELECT DISTINCT uuid, epoch_ms(date_utc_epoch)::DATE AS day FROM mail_records),
s AS (SELECT day, count(*) AS n FROM d WHERE isodow(day) = 1 GROUP BY day)
SELECT day, n, 100.0 * n / (SELECT max(n) FROM s) AS pct, floor(100.0 * n / (SELECT max(n) FROM s))::INTEGER AS pct_int FROM s
