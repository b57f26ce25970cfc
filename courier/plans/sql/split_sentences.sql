-- Sentence pieces of every body, blank pieces dropped.
WITH m AS (SELECT DISTINCT uuid, body FROM mail_records WHERE body IS NOT NULL),
p AS (SELECT uuid, list_filter(string_split(regexp_replace(body, '([.!?])[ \t\n\x0B\f\r]+([A-Z])', '\1' || chr(1) || '\2', 'g'), chr(1)),
                   lambda p: regexp_replace(p, '[ \t\n\x0B\f\r]', '', 'g') <> '') AS ps FROM m)
SELECT uuid, (generate_subscripts(ps, 1) - 1)::INTEGER AS pos, unnest(ps) AS sentence FROM p
