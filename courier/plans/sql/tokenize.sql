-- Lower-case letter tokens of every record.
SELECT DISTINCT uuid, coalesce(list_filter(regexp_extract_all(lower(body), '[a-z]+'), lambda t: length(t) <= 76), []::VARCHAR[]) AS tokens FROM mail_records
