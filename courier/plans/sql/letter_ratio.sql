-- Letters over non-white-space characters per record.
SELECT uuid, CASE WHEN length(regexp_replace(body, '[ \t\n\x0B\f\r]', '', 'g')) > 0
       THEN len(regexp_extract_all(body, '\p{L}')) / length(regexp_replace(body, '[ \t\n\x0B\f\r]', '', 'g')) END AS ratio FROM (SELECT DISTINCT uuid, body FROM mail_records)
