-- Body length in code points and in ASCII word runs.
SELECT DISTINCT uuid, length(body)::BIGINT AS n_chars,
       CASE WHEN body IS NULL THEN NULL ELSE len(regexp_extract_all(body, '[A-Za-z0-9_]+')) END::BIGINT AS n_words
FROM mail_records
