-- Sentences each requested author wrote, forwards and signatures stripped.
WITH authors AS (
  SELECT author_addr FROM generation_requests WHERE author_addr IS NOT NULL
  UNION SELECT author_addr FROM scoring_requests WHERE author_addr IS NOT NULL
),
named AS (
  SELECT a.author_addr, o.sign_off FROM authors a JOIN mailbox_owners o ON o.address = a.author_addr
  WHERE o.sign_off IS NOT NULL AND o.sign_off <> ''
),
cm AS (SELECT DISTINCT n.author_addr, n.sign_off, r.uuid, r.body FROM mail_records r JOIN named n ON r.from_addr = n.author_addr),
ct AS (
  SELECT author_addr, uuid,
         regexp_extract(split_part(replace(body, chr(10), ' '), '---------------------- Forwarded by', 1), '(?s)^(.*?[ \t\n\x0B\f\r])' || regexp_escape(sign_off), 1) AS text
  FROM cm WHERE CASE WHEN length(regexp_replace(body, '[ \t\n\x0B\f\r]', '', 'g')) > 0 THEN len(regexp_extract_all(body, '\p{L}')) / length(regexp_replace(body, '[ \t\n\x0B\f\r]', '', 'g')) END > 0.8
),
cs AS (SELECT author_addr, uuid, list_filter(string_split(regexp_replace(text, '([.!?])[ \t\n\x0B\f\r]+([A-Z])', '\1' || chr(1) || '\2', 'g'), chr(1)), lambda p: regexp_replace(p, '[ \t\n\x0B\f\r]', '', 'g') <> '') AS ps FROM ct WHERE text <> ''),
corpus AS (SELECT author_addr, uuid, (generate_subscripts(ps, 1) - 1)::INTEGER AS pos, unnest(ps) AS sentence FROM cs)
SELECT * FROM corpus
