-- The ten mails most like each topic search's earliest hit, by the cosine of their TF-IDF vectors.
WITH m AS (SELECT DISTINCT uuid, body FROM mail_records),
tok AS (SELECT uuid, unnest(list_filter(regexp_extract_all(lower(body), '[a-z]+'), lambda t: length(t) <= 76)) AS term FROM m),
counts AS (SELECT uuid, term, count(*) AS tf FROM tok GROUP BY 1, 2),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY 1),
vocab AS (
  SELECT term, df FROM dfs
  WHERE df > 1 AND length(term) BETWEEN 3 AND 76 AND NOT list_contains(['the', 'and', 'enron', 'for', 'com', 'you', 'ect', 'that', 'this', 'with', 'from', 'will', 'have', 'are', 'hou'], term)
    AND NOT regexp_matches(term, 'aaaaa|bbbbb|ccccc|ddddd|eeeee|fffff|ggggg|hhhhh|iiiii|jjjjj|kkkkk|lllll|mmmmm|nnnnn|ooooo|ppppp|qqqqq|rrrrr|sssss|ttttt|uuuuu|vvvvv|wwwww|xxxxx|yyyyy|zzzzz')
),
tfx AS (SELECT c.uuid, c.term, c.tf, v.df, max(c.tf) OVER (PARTITION BY c.uuid) AS max_tf FROM counts c JOIN vocab v USING (term)),
scores AS (
  SELECT uuid, term, tf, df, max_tf,
         (0.5 + 0.5 * tf / max_tf) * ln((SELECT count(DISTINCT uuid) FROM mail_records) / df) AS tfidf
  FROM tfx
),
ranked AS (SELECT uuid, term, row_number() OVER (PARTITION BY uuid ORDER BY round(tfidf, 9) DESC, term) AS rk FROM scores),
summaries AS (SELECT uuid, list(term ORDER BY rk) AS terms FROM ranked WHERE rk <= 10 GROUP BY uuid),
req AS (SELECT request_id, list_distinct(terms) AS terms FROM topic_requests WHERE len(terms) > 0),
hits AS (
  SELECT r.request_id, s.uuid, s.terms AS summary FROM req r JOIN summaries s
  ON len(list_filter(r.terms, lambda t: list_contains(s.terms, t))) = len(r.terms)
),
times AS (SELECT DISTINCT uuid, date_utc_epoch, body FROM mail_records),
seeds AS (
  SELECT request_id, uuid AS seed_uuid, body AS seed_body FROM hits JOIN times USING (uuid)
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY date_utc_epoch, uuid) = 1
),
lengths AS (SELECT uuid, sqrt(sum(tfidf * tfidf)) AS length FROM scores GROUP BY uuid),
candidates AS (SELECT body, min(uuid) AS uuid FROM times GROUP BY body),
products AS (
  SELECT request_id, seed_uuid, b.uuid, sum(a.tfidf * b.tfidf) AS product
  FROM seeds JOIN scores a ON a.uuid = seed_uuid JOIN scores b USING (term)
  JOIN candidates c ON c.uuid = b.uuid WHERE c.body <> seed_body GROUP BY ALL
),
alike AS (
  SELECT request_id, seed_uuid, p.uuid, product / (a.length * b.length) AS similarity
  FROM products p JOIN lengths a ON a.uuid = seed_uuid JOIN lengths b ON b.uuid = p.uuid
),
best AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 9) DESC, uuid) AS rank FROM alike WHERE round(similarity, 9) > 0)
SELECT request_id, rank, seed_uuid, uuid, similarity FROM best WHERE rank <= 10
