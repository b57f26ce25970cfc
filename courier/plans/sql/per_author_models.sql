-- A trigram model per mailbox owner with a sign-off, from their signed prose.
WITH named AS (SELECT user_name, address, sign_off FROM mailbox_owners WHERE sign_off IS NOT NULL AND sign_off <> ''),
cm AS (SELECT DISTINCT n.user_name, n.sign_off, r.uuid, r.body FROM mail_records r JOIN named n ON r.from_addr = n.address),
ct AS (
  SELECT user_name, uuid,
         regexp_extract(split_part(replace(body, chr(10), ' '), '---------------------- Forwarded by', 1),
                        '(?s)^(.*?[ \t\n\x0B\f\r])' || regexp_escape(sign_off), 1) AS text
  FROM cm WHERE CASE WHEN length(regexp_replace(body, '[ \t\n\x0B\f\r]', '', 'g')) > 0 THEN len(regexp_extract_all(body, '\p{L}')) / length(regexp_replace(body, '[ \t\n\x0B\f\r]', '', 'g')) END > 0.8
),
s AS (SELECT user_name, unnest(list_filter(string_split(regexp_replace(text, '([.!?])[ \t\n\x0B\f\r]+([A-Z])', '\1' || chr(1) || '\2', 'g'), chr(1)), lambda p: regexp_replace(p, '[ \t\n\x0B\f\r]', '', 'g') <> '')) AS sentence FROM ct WHERE text <> ''),
p AS (SELECT user_name, ['', ''] || regexp_extract_all(sentence, '[^ \t\n\x0B\f\r]+') || ['', ''] AS padded FROM s),
g AS (
  SELECT user_name, padded[i + 1] AS w1, padded[i + 2] AS w2, padded[i + 3] AS w3
  FROM (SELECT user_name, padded, unnest(range(0, len(padded) - 2)) AS i FROM p WHERE len(padded) > 4)
),
c AS (SELECT user_name, w1, w2, w3, count(*) AS n FROM g GROUP BY ALL)
SELECT user_name, w1, w2, w3, n, n / sum(n) OVER (PARTITION BY user_name, w1, w2) AS p FROM c
