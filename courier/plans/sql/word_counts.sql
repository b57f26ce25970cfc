-- Occurrences of every word, case-sensitive.
WITH m AS (SELECT DISTINCT uuid, body FROM mail_records WHERE body IS NOT NULL)
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(body, '[A-Za-z0-9_]+')) AS word FROM m) GROUP BY 1
