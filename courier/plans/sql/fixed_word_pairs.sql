-- Word pairs that stand together more often than by chance, by log-likelihood ratio.
WITH m AS (
  SELECT uuid, body
  FROM (SELECT DISTINCT uuid, message_id, body FROM mail_records)
  QUALIFY row_number() OVER (PARTITION BY CASE WHEN regexp_replace(message_id, '[ \t\n\x0B\f\r]', '', 'g') <> '' THEN 'id ' || message_id ELSE 'uuid ' || uuid END ORDER BY uuid) = 1
),
t AS (SELECT uuid, list_filter(regexp_extract_all(lower(body), '[a-z]+'), lambda t: length(t) <= 76) AS t FROM m),
p AS (SELECT uuid, t[i] AS w1, t[i + 1] AS w2 FROM (SELECT uuid, t, unnest(range(1, len(t))) AS i FROM t)),
c AS (SELECT w1, w2, count(*) AS n, count(DISTINCT uuid) AS n_mails FROM p GROUP BY w1, w2),
s AS (SELECT w1, w2, n_mails, n::DOUBLE AS n, (sum(n) OVER (PARTITION BY w1))::DOUBLE AS a, (sum(n) OVER (PARTITION BY w2))::DOUBLE AS b, (sum(n) OVER ())::DOUBLE AS total FROM c),
o AS (
  SELECT *, 2 * (n * ln(n * total / (a * b)) + CASE WHEN a > n THEN (a - n) * ln((a - n) * total / (a * (total - b))) ELSE 0 END
                 + CASE WHEN b > n THEN (b - n) * ln((b - n) * total / ((total - a) * b)) ELSE 0 END
                 + CASE WHEN total - a - b + n > 0 THEN (total - a - b + n) * ln((total - a - b + n) * total / ((total - a) * (total - b))) ELSE 0 END) AS score
  FROM s
)
SELECT w1, w2, n::BIGINT AS n, score FROM o
WHERE n_mails > 1 AND n > a * b / total AND round(score, 6) > 10.83 AND length(w1) >= 3 AND length(w2) >= 3
  AND NOT list_contains(['the', 'and', 'enron', 'for', 'com', 'you', 'ect', 'that', 'this', 'with', 'from', 'will', 'have', 'are', 'hou'], w1) AND NOT list_contains(['the', 'and', 'enron', 'for', 'com', 'you', 'ect', 'that', 'this', 'with', 'from', 'will', 'have', 'are', 'hou'], w2)
  AND NOT regexp_matches(w1 || ' ' || w2, 'aaaaa|bbbbb|ccccc|ddddd|eeeee|fffff|ggggg|hhhhh|iiiii|jjjjj|kkkkk|lllll|mmmmm|nnnnn|ooooo|ppppp|qqqqq|rrrrr|sssss|ttttt|uuuuu|vvvvv|wwwww|xxxxx|yyyyy|zzzzz')
