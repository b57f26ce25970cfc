-- Every owner with the number of records sent from their address.
WITH c AS (SELECT from_addr, count(DISTINCT uuid) AS n FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1)
SELECT o.user_name, o.address, coalesce(c.n, 0) AS n_sent
FROM mailbox_owners o LEFT JOIN c ON c.from_addr = o.address
