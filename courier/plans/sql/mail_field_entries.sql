-- One row per metadata map entry of every record.
SELECT DISTINCT uuid, field, value FROM (
  SELECT uuid, unnest(map_keys(mail_fields)) AS field, unnest(map_values(mail_fields)) AS value
  FROM mail_records
)
