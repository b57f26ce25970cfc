-- Raw rows, distinct records and distinct non-NULL message ids.
SELECT count(*) AS n_rows, count(DISTINCT uuid) AS n_records, count(DISTINCT message_id) AS n_messages
FROM mail_records
