-- Users, total folders, fewest, most and average folders per user.
WITH x AS (
  SELECT mail_fields['UserName'] AS user_name, count(DISTINCT mail_fields['FolderName']) AS n_folders
  FROM mail_records
  WHERE mail_fields['UserName'] IS NOT NULL AND mail_fields['FolderName'] IS NOT NULL
  GROUP BY 1
)
SELECT count(n_folders) AS total_users, coalesce(sum(n_folders), 0) AS total_folders,
       min(n_folders) AS min_folders, max(n_folders) AS max_folders,
       sum(n_folders) / count(n_folders) AS avg_folders
FROM x
