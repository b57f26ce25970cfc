-- Distinct folders of the user with the most folders, in binary order.
WITH x AS (
  SELECT mail_fields['UserName'] AS user_name, count(DISTINCT mail_fields['FolderName']) AS n_folders
  FROM mail_records
  WHERE mail_fields['UserName'] IS NOT NULL AND mail_fields['FolderName'] IS NOT NULL
  GROUP BY 1
), u AS (SELECT user_name FROM x ORDER BY n_folders DESC, user_name LIMIT 1),
f AS (
  SELECT DISTINCT mail_fields['FolderName'] AS folder_name FROM mail_records
  WHERE mail_fields['UserName'] = (SELECT user_name FROM u) AND mail_fields['FolderName'] IS NOT NULL
)
SELECT folder_name, row_number() OVER (ORDER BY folder_name)::INTEGER AS pos FROM f
