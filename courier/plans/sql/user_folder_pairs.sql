-- Mailbox user and folder of every record holding both keys.
SELECT DISTINCT uuid, mail_fields['UserName'] AS user_name, mail_fields['FolderName'] AS folder_name
FROM mail_records
WHERE mail_fields['UserName'] IS NOT NULL AND mail_fields['FolderName'] IS NOT NULL
