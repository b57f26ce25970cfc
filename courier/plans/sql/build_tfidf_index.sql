-- The stored TF-IDF index with its frequencies.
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
)
SELECT uuid, term, tf, df, max_tf, tfidf FROM scores
