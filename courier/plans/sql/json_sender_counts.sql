-- Valid JSON-lines objects per From header text.
SELECT json_extract_string(line, '$.headers.From') AS sender, count(*) AS n
FROM mail_json_lines WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
GROUP BY 1
