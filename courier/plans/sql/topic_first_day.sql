-- Mail strictly inside each span on its first day, with summaries.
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
times AS (SELECT DISTINCT uuid, date_utc_epoch FROM mail_records),
spans AS (
  SELECT request_id, min(date_utc_epoch) AS first_ms, max(date_utc_epoch) AS last_ms, count(DISTINCT h.uuid) AS n_hits
  FROM hits h JOIN times USING (uuid) GROUP BY request_id
),
firstday AS (
  SELECT s.request_id, t.uuid, t.date_utc_epoch, su.terms AS summary,
         row_number() OVER (PARTITION BY s.request_id ORDER BY t.date_utc_epoch, t.uuid)::INTEGER AS pos
  FROM spans s JOIN times t
    ON epoch_ms(t.date_utc_epoch)::DATE = epoch_ms(s.first_ms)::DATE
   AND t.date_utc_epoch > s.first_ms AND t.date_utc_epoch < s.last_ms
  JOIN summaries su ON su.uuid = t.uuid
)
SELECT request_id, pos, uuid, epoch_ms(date_utc_epoch) AS sent_at, summary FROM firstday
