-- Every sender with its owner, if any.
WITH c AS (SELECT from_addr, count(DISTINCT uuid) AS n FROM mail_records WHERE from_addr IS NOT NULL GROUP BY 1)
SELECT c.from_addr AS sender, o.user_name, c.n FROM c LEFT JOIN mailbox_owners o ON o.address = c.from_addr
