-- Total code points over non-NULL bodies.
SELECT sum(length(body))::BIGINT AS total FROM (SELECT DISTINCT uuid, body FROM mail_records)
