-- The ten senders with the most records, ties by sender.
WITH c AS (
  SELECT from_addr AS sender, count(DISTINCT uuid) AS n FROM mail_records
  WHERE from_addr IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY n DESC, sender)::INTEGER AS rank, sender, n
FROM c ORDER BY n DESC, sender LIMIT 10
