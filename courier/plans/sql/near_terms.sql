-- Vocabulary terms within edit distance 1 of each distinct search term.
WITH m AS (SELECT DISTINCT uuid, body FROM mail_records),
tok AS (SELECT uuid, unnest(list_filter(regexp_extract_all(lower(body), '[a-z]+'), lambda t: length(t) <= 76)) AS term FROM m),
counts AS (SELECT uuid, term, count(*) AS tf FROM tok GROUP BY 1, 2),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY 1),
vocab AS (
  SELECT term, df FROM dfs
  WHERE df > 1 AND length(term) BETWEEN 3 AND 76 AND NOT list_contains(['the', 'and', 'enron', 'for', 'com', 'you', 'ect', 'that', 'this', 'with', 'from', 'will', 'have', 'are', 'hou'], term)
    AND NOT regexp_matches(term, 'aaaaa|bbbbb|ccccc|ddddd|eeeee|fffff|ggggg|hhhhh|iiiii|jjjjj|kkkkk|lllll|mmmmm|nnnnn|ooooo|ppppp|qqqqq|rrrrr|sssss|ttttt|uuuuu|vvvvv|wwwww|xxxxx|yyyyy|zzzzz')
),
probes AS (SELECT DISTINCT unnest(terms) AS probe FROM topic_requests)
SELECT probe, term, levenshtein(probe, term)::INTEGER AS distance FROM probes, vocab
WHERE probe IS NOT NULL AND abs(length(probe) - length(term)) <= 1 AND levenshtein(probe, term) <= 1
