-- Records whose body is NULL, empty or only white space.
SELECT count(*) FILTER (WHERE body IS NULL OR regexp_replace(body, '[ \t\n\x0B\f\r]', '', 'g') = '') AS n
FROM (SELECT DISTINCT uuid, body FROM mail_records)
