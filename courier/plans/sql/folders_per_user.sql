-- Distinct folder names per mailbox user.
SELECT mail_fields['UserName'] AS user_name, count(DISTINCT mail_fields['FolderName']) AS n_folders
  FROM mail_records
  WHERE mail_fields['UserName'] IS NOT NULL AND mail_fields['FolderName'] IS NOT NULL
  GROUP BY 1
