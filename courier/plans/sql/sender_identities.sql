-- Sender texts of both exports under one address each.
WITH texts AS (
  SELECT from_addr AS t, 1 AS r, 0 AS l FROM (SELECT DISTINCT uuid, from_addr FROM mail_records)
  UNION ALL
  SELECT json_extract_string(line, '$.headers.From'), 0, 1 FROM mail_json_lines WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
),
found AS (SELECT *, lower(trim(CASE WHEN contains(t, '<') AND contains(string_split(t, '<')[-1], '>') THEN string_split(string_split(t, '<')[-1], '>')[1] ELSE t END, E' \t\r\n')) AS address FROM texts WHERE t IS NOT NULL),
names AS (SELECT lower(trim(CASE WHEN contains(address, '<') AND contains(string_split(address, '<')[-1], '>') THEN string_split(string_split(address, '<')[-1], '>')[1] ELSE address END, E' \t\r\n')) AS address, min(user_name) AS user_name FROM mailbox_owners GROUP BY 1)
SELECT address, sum(r)::BIGINT AS n_records, sum(l)::BIGINT AS n_lines, list_sort(list(DISTINCT t)) AS spellings, any_value(user_name) AS user_name
FROM found LEFT JOIN names USING (address) WHERE address <> '' GROUP BY address
