-- Lower-cased words in order without the default stop list.
WITH m AS (SELECT DISTINCT uuid, body FROM mail_records WHERE body IS NOT NULL)
SELECT uuid,
       list_filter(list_transform(regexp_extract_all(body, '[A-Za-z0-9_]+'), lambda w: lower(w)),
                   lambda w: NOT list_contains(['in', 'it', 'let', 'no', 'or', 'the'], w)) AS words
FROM m
