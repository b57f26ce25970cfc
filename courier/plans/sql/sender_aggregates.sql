-- Per sender: records, body characters, first and last sending time.
WITH m AS (
  SELECT DISTINCT uuid, from_addr, date_utc_epoch, length(body) AS c FROM mail_records WHERE from_addr IS NOT NULL
)
SELECT from_addr AS sender, count(*) AS n, sum(c) AS total_chars,
       epoch_ms(min(date_utc_epoch)) AS first_sent, epoch_ms(max(date_utc_epoch)) AS last_sent
FROM m GROUP BY 1
