-- The candidate author whose model scores each sentence highest.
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
corpus AS (SELECT author_addr, uuid, (generate_subscripts(ps, 1) - 1)::INTEGER AS pos, unnest(ps) AS sentence FROM cs),
grams AS (SELECT author_addr, uuid, pos, i::INTEGER AS idx, padded[i + 1] AS w1, padded[i + 2] AS w2, padded[i + 3] AS w3
  FROM (SELECT author_addr, uuid, pos, padded, unnest(range(0, len(padded) - 2)) AS i
        FROM (SELECT author_addr, uuid, pos, ['', ''] || regexp_extract_all(sentence, '[^ \t\n\x0B\f\r]+') || ['', ''] AS padded FROM corpus
              WHERE len(regexp_extract_all(sentence, '[^ \t\n\x0B\f\r]+')) > 0))),
counts AS (SELECT author_addr, w1, w2, w3, count(*) AS n FROM grams GROUP BY ALL),
model AS (SELECT author_addr, w1, w2, w3, n, n / sum(n) OVER (PARTITION BY author_addr, w1, w2) AS p FROM counts),
st AS (SELECT request_id, i::INTEGER AS idx, padded[i + 1] AS w1, padded[i + 2] AS w2, padded[i + 3] AS w3
  FROM (SELECT request_id, padded, unnest(range(0, len(padded) - 2)) AS i
        FROM (SELECT request_id, ['', ''] || regexp_extract_all(sentence, '[^ \t\n\x0B\f\r]+') || ['', ''] AS padded FROM scoring_requests
              WHERE len(regexp_extract_all(sentence, '[^ \t\n\x0B\f\r]+')) > 0))),
k AS (SELECT request_id, count(*) AS k FROM st GROUP BY 1),
seen AS (SELECT st.request_id, m.author_addr, count(*) AS matched, sum(ln(m.p)) AS lp FROM st JOIN model m USING (w1, w2, w3) GROUP BY 1, 2),
ok AS (SELECT seen.* FROM seen JOIN k USING (request_id) WHERE matched = k.k),
bb AS (SELECT request_id, first(author_addr ORDER BY lp DESC, author_addr) AS best_author, max(lp) AS best_log_prob FROM ok GROUP BY 1)
SELECT k.request_id, bb.best_author, bb.best_log_prob FROM k LEFT JOIN bb USING (request_id)
