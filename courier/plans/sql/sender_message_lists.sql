-- Sorted distinct uuids per sender.
SELECT from_addr AS sender, list_sort(list(DISTINCT uuid)) AS uuids FROM mail_records
WHERE from_addr IS NOT NULL GROUP BY 1
