-- Greedy walks, one sentence per request.
WITH RECURSIVE authors AS (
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
best AS (SELECT author_addr, w1, w2, arg_min(w3, (-n, w3)) AS w3, max(n) AS n FROM model GROUP BY ALL),
walk(request_id, author_addr, w1, w2, draw_key, max_words, start, words, done, truncated) AS (
  SELECT request_id, author_addr, w1, w2, draw_key, max_words, w2, []::VARCHAR[], max_words <= 0, max_words <= 0
  FROM generation_requests
  UNION ALL
  SELECT g.request_id, g.author_addr,
         CASE WHEN p.w3 IS NULL OR p.w3 = '' THEN g.w1 ELSE g.w2 END,
         CASE WHEN p.w3 IS NULL OR p.w3 = '' THEN g.w2 ELSE p.w3 END,
         g.draw_key, g.max_words, g.start,
         CASE WHEN p.w3 IS NULL OR p.w3 = '' THEN g.words ELSE list_append(g.words, p.w3) END,
         p.w3 IS NULL OR p.w3 = '' OR len(g.words) + 1 >= g.max_words,
         NOT (p.w3 IS NULL OR p.w3 = '') AND len(g.words) + 1 >= g.max_words
  FROM walk g LEFT JOIN best p ON p.author_addr = g.author_addr AND p.w1 = g.w1 AND p.w2 = g.w2
  WHERE NOT g.done
),
sentences AS (
  SELECT request_id,
         array_to_string(CASE WHEN start <> '' THEN [start] ELSE []::VARCHAR[] END || words, ' ') AS sentence,
         len(words)::INTEGER AS n_words, truncated
  FROM walk WHERE done
)
SELECT * FROM sentences
