-- Distinct records addressed to each recipient address.
SELECT recipient, count(DISTINCT uuid) AS n
FROM (SELECT uuid, unnest(to_addrs) AS recipient FROM mail_records)
WHERE recipient IS NOT NULL
GROUP BY 1
