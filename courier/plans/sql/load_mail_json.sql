-- Parsed JSON-lines objects; other lines are quarantined.
SELECT line_id, file_name,
       json_extract_string(line, '$.headers.From') AS sender,
       json_extract_string(line, '$.headers.To') AS recipients,
       json_extract_string(line, '$.headers.Subject') AS subject,
       json_extract_string(line, '$.headers.Date') AS date_header,
       json_extract_string(line, '$.headers."Message-ID"') AS message_id,
       json_extract_string(line, '$.payload') AS payload
FROM mail_json_lines WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
