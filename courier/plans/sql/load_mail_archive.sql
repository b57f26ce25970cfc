-- The canonical mail table, one row per uuid.
SELECT DISTINCT uuid, message_id, from_addr AS sender, epoch_ms(date_utc_epoch) AS sent_at, body,
       mail_fields['UserName'] AS user_name, mail_fields['FolderName'] AS folder_name, mail_fields, loaded_at
FROM mail_records
