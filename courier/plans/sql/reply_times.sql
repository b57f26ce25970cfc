-- Which message each reply answers: the latest earlier one of its thread, to the replier and by someone else.
WITH m AS (
  SELECT uuid, from_addr, to_addrs, subject, date_utc_epoch
  FROM (SELECT DISTINCT uuid, message_id, from_addr, to_addrs, subject, date_utc_epoch FROM mail_records)
  QUALIFY row_number() OVER (PARTITION BY CASE WHEN regexp_replace(message_id, '[ \t\n\x0B\f\r]', '', 'g') <> '' THEN 'id ' || message_id ELSE 'uuid ' || uuid END ORDER BY uuid) = 1
),
k AS (
  SELECT uuid, date_utc_epoch AS ms, to_addrs, lower(trim(CASE WHEN contains(from_addr, '<') AND contains(string_split(from_addr, '<')[-1], '>') THEN string_split(string_split(from_addr, '<')[-1], '>')[1] ELSE from_addr END, E' \t\r\n')) AS sender,
         regexp_matches(subject, '(?i)^[ \t\n\x0B\f\r]*re:') AS is_reply,
         lower(regexp_replace(regexp_replace(subject, '(?i)^([ \t\n\x0B\f\r]*(re|fw|fwd)[ \t\n\x0B\f\r]*:)+', ''),
               '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS thread
  FROM m
),
mail AS (SELECT * FROM k WHERE thread <> '' AND sender <> ''),
received AS (SELECT DISTINCT uuid, ms, sender, thread, lower(trim(CASE WHEN contains(t, '<') AND contains(string_split(t, '<')[-1], '>') THEN string_split(string_split(t, '<')[-1], '>')[1] ELSE t END, E' \t\r\n')) AS address FROM (SELECT *, unnest(to_addrs) AS t FROM mail))
SELECT r.uuid, a.uuid AS answered_uuid, r.sender AS replier, a.sender AS asker, r.ms - a.ms AS waited_ms
FROM mail r JOIN received a ON r.thread = a.thread AND r.sender = a.address AND a.sender <> r.sender AND a.ms < r.ms
WHERE r.is_reply
QUALIFY row_number() OVER (PARTITION BY r.uuid ORDER BY a.ms DESC, a.uuid) = 1
