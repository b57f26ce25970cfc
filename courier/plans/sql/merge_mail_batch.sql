-- The archive after upserting the late batch: one row per uuid, as stored.
SELECT DISTINCT * FROM mail_records
