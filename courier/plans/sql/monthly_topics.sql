-- The ten terms whose share of a month's mail exceeds their share of all mail most.
WITH m AS (SELECT DISTINCT uuid, body FROM mail_records),
tok AS (SELECT uuid, unnest(list_filter(regexp_extract_all(lower(body), '[a-z]+'), lambda t: length(t) <= 76)) AS term FROM m),
counts AS (SELECT uuid, term, count(*) AS tf FROM tok GROUP BY 1, 2),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY 1),
vocab AS (
  SELECT term, df FROM dfs
  WHERE df > 1 AND length(term) BETWEEN 3 AND 76 AND NOT list_contains(['the', 'and', 'enron', 'for', 'com', 'you', 'ect', 'that', 'this', 'with', 'from', 'will', 'have', 'are', 'hou'], term)
    AND NOT regexp_matches(term, 'aaaaa|bbbbb|ccccc|ddddd|eeeee|fffff|ggggg|hhhhh|iiiii|jjjjj|kkkkk|lllll|mmmmm|nnnnn|ooooo|ppppp|qqqqq|rrrrr|sssss|ttttt|uuuuu|vvvvv|wwwww|xxxxx|yyyyy|zzzzz')
),
months AS (
  SELECT date_trunc('month', epoch_ms(date_utc_epoch))::DATE AS month, uuid FROM (SELECT DISTINCT uuid, date_utc_epoch FROM mail_records)
),
sizes AS (SELECT month, count(*) AS n_month FROM months GROUP BY 1),
shares AS (
  SELECT month, term, count(*) AS n_mails, count(*) / any_value(n_month) - any_value(df) / (SELECT count(*) FROM months) AS rise
  FROM counts JOIN vocab USING (term) JOIN months USING (uuid) JOIN sizes USING (month) GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY round(rise, 9) DESC, term) AS rank FROM shares WHERE round(rise, 9) > 0)
SELECT month, rank, term, n_mails, rise FROM ranked WHERE rank <= 10
