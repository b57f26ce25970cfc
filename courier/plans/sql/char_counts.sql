-- Occurrences of every code point over all bodies.
WITH m AS (SELECT DISTINCT uuid, body FROM mail_records WHERE body IS NOT NULL)
SELECT ch, count(*) AS n FROM (SELECT unnest(regexp_extract_all(body, '(?s).')) AS ch FROM m) GROUP BY 1
