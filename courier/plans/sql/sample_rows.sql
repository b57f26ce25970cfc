-- The 10 uuids with the smallest seeded MD5 draw.
WITH m AS (SELECT DISTINCT uuid, body FROM mail_records)
SELECT uuid, body FROM m ORDER BY ('0x' || substr(md5('42:' || uuid), 1, 15))::BIGINT, uuid LIMIT 10
