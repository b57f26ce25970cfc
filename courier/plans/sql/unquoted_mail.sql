-- Each message without the lines of four words or more that earlier mail of its thread holds.
WITH m AS (
  SELECT uuid, subject, date_utc_epoch, body
  FROM (SELECT DISTINCT uuid, message_id, subject, date_utc_epoch, body FROM mail_records)
  QUALIFY row_number() OVER (PARTITION BY CASE WHEN regexp_replace(message_id, '[ \t\n\x0B\f\r]', '', 'g') <> '' THEN 'id ' || message_id ELSE 'uuid ' || uuid END ORDER BY uuid) = 1
),
k AS (
  SELECT uuid, date_utc_epoch AS ms, string_split(replace(body, chr(13), ''), chr(10)) AS lines,
         lower(regexp_replace(regexp_replace(subject, '(?i)^([ \t\n\x0B\f\r]*(re|fw|fwd)[ \t\n\x0B\f\r]*:)+', ''),
               '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS thread
  FROM m
),
l AS (SELECT uuid, ms, thread, i, lines[i] AS line FROM (SELECT *, unnest(range(1, len(lines) + 1)) AS i FROM k)),
b AS (SELECT *, regexp_replace(line, '^[> \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS bare FROM l),
f AS (SELECT thread, bare, min(ms) AS first_at FROM b WHERE thread <> '' AND len(regexp_extract_all(bare, '[^ \t\n\x0B\f\r]+')) >= 4 GROUP BY ALL),
own AS (SELECT b.*, coalesce(f.first_at < b.ms, false) AS quoted FROM b LEFT JOIN f USING (thread, bare)),
t AS (SELECT uuid, coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (WHERE NOT quoted), '') AS own_text, count_if(quoted)::BIGINT AS n_quoted FROM own GROUP BY uuid)
SELECT k.uuid, own_text, coalesce(n_quoted, 0) AS n_quoted FROM k LEFT JOIN t USING (uuid)
