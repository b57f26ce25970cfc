-- One row per word occurrence with its 0-based position.
WITH m AS (SELECT DISTINCT uuid, body FROM mail_records WHERE body IS NOT NULL),
w AS (SELECT uuid, regexp_extract_all(body, '[A-Za-z0-9_]+') AS ws FROM m)
SELECT uuid, (generate_subscripts(ws, 1) - 1)::INTEGER AS pos, unnest(ws) AS word FROM w
