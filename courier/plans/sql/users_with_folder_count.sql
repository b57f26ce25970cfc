-- Users whose folder count equals the largest folder count.
WITH x AS (
  SELECT mail_fields['UserName'] AS user_name, count(DISTINCT mail_fields['FolderName']) AS n_folders
  FROM mail_records
  WHERE mail_fields['UserName'] IS NOT NULL AND mail_fields['FolderName'] IS NOT NULL
  GROUP BY 1
)
SELECT user_name, n_folders FROM x WHERE n_folders = (SELECT max(n_folders) FROM x)
