-- Per UTC month of arrival: records arrived, and those sent more than 30 days (2,592,000,000 ms) before arriving.
WITH a AS (SELECT uuid, min(loaded_at) AS loaded_at, min(date_utc_epoch) AS sent FROM mail_records GROUP BY uuid)
SELECT date_trunc('month', (loaded_at AT TIME ZONE 'UTC'))::DATE AS month, count(*) AS n_arrived,
       count(*) FILTER (WHERE epoch_ms(loaded_at) - sent > 2592000000) AS n_late
FROM a GROUP BY 1
