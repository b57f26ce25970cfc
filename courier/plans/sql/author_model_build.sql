-- The most frequent JSON sender's trigram model from their signed prose.
WITH v AS (
  SELECT line_id, json_extract_string(line, '$.headers.From') AS sender, json_extract_string(line, '$.payload') AS payload
  FROM mail_json_lines WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
),
a AS (SELECT sender FROM v WHERE sender IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, sender LIMIT 1),
nm AS (SELECT min(sign_off) AS name FROM mailbox_owners WHERE address = (SELECT sender FROM a)),
m AS (SELECT line_id, payload FROM v WHERE starts_with(sender, (SELECT sender FROM a))),
t AS (
  SELECT line_id,
         regexp_extract(split_part(replace(payload, chr(10), ' '), '---------------------- Forwarded by', 1),
                        '(?s)^(.*?[ \t\n\x0B\f\r])' || regexp_escape((SELECT name FROM nm)), 1) AS text
  FROM m WHERE CASE WHEN length(regexp_replace(payload, '[ \t\n\x0B\f\r]', '', 'g')) > 0 THEN len(regexp_extract_all(payload, '\p{L}')) / length(regexp_replace(payload, '[ \t\n\x0B\f\r]', '', 'g')) END > 0.8 AND (SELECT name FROM nm) <> ''
),
s AS (SELECT line_id, unnest(list_filter(string_split(regexp_replace(text, '([.!?])[ \t\n\x0B\f\r]+([A-Z])', '\1' || chr(1) || '\2', 'g'), chr(1)), lambda p: regexp_replace(p, '[ \t\n\x0B\f\r]', '', 'g') <> '')) AS sentence FROM t WHERE text <> ''),
p AS (SELECT ['', ''] || regexp_extract_all(sentence, '[^ \t\n\x0B\f\r]+') || ['', ''] AS padded FROM s),
g AS (
  SELECT padded[i + 1] AS w1, padded[i + 2] AS w2, padded[i + 3] AS w3
  FROM (SELECT padded, unnest(range(0, len(padded) - 2)) AS i FROM p WHERE len(padded) > 4)
),
c AS (SELECT w1, w2, w3, count(*) AS n FROM g GROUP BY ALL)
SELECT w1, w2, w3, n, n / sum(n) OVER (PARTITION BY w1, w2) AS p FROM c
