-- Distinct uuids per exact from_addr; NULL senders form one row.
SELECT from_addr AS sender, count(DISTINCT uuid) AS n FROM mail_records GROUP BY 1
