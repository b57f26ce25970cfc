-- Per mailbox user: records sent and records filed, side by side.
WITH keys AS (
  SELECT user_name FROM mailbox_owners
  UNION SELECT mail_fields['UserName'] FROM mail_records WHERE mail_fields['UserName'] IS NOT NULL
), sent AS (
  SELECT o.user_name, list_sort(list(DISTINCT m.uuid)) AS sent
  FROM mailbox_owners o JOIN mail_records m ON m.from_addr = o.address GROUP BY 1
), filed AS (
  SELECT mail_fields['UserName'] AS user_name, list_sort(list(DISTINCT uuid)) AS filed
  FROM mail_records WHERE mail_fields['UserName'] IS NOT NULL GROUP BY 1
)
SELECT k.user_name, coalesce(sent, []::VARCHAR[]) AS sent, coalesce(filed, []::VARCHAR[]) AS filed
FROM keys k LEFT JOIN sent USING (user_name) LEFT JOIN filed USING (user_name)
