-- One row per message id, with the mailboxes holding a copy; records without an id stand for themselves.
WITH m AS (
  SELECT DISTINCT uuid, message_id, from_addr, date_utc_epoch, subject, body, mail_fields['UserName'] AS user_name,
         CASE WHEN regexp_replace(message_id, '[ \t\n\x0B\f\r]', '', 'g') <> '' THEN 'id ' || message_id ELSE 'uuid ' || uuid END AS key
  FROM mail_records
),
g AS (
  SELECT min(uuid) AS uuid, count(*) AS n_copies,
         list_sort(coalesce(list(DISTINCT user_name) FILTER (WHERE user_name IS NOT NULL), [])) AS mailboxes,
         count(DISTINCT row(from_addr, date_utc_epoch, body)) = 1 AS copies_agree
  FROM m GROUP BY key
)
SELECT uuid, message_id, from_addr AS sender, epoch_ms(date_utc_epoch) AS sent_at, subject, body, n_copies, mailboxes, copies_agree
FROM g JOIN m USING (uuid)
