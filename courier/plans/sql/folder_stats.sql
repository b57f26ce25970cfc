-- Count, mean, population stdev, max, min and sum of folders per user.
WITH x AS (
  SELECT mail_fields['UserName'] AS user_name, count(DISTINCT mail_fields['FolderName']) AS n_folders
  FROM mail_records
  WHERE mail_fields['UserName'] IS NOT NULL AND mail_fields['FolderName'] IS NOT NULL
  GROUP BY 1
)
SELECT count(n_folders) AS n_users, avg(n_folders) AS mean, stddev_pop(n_folders) AS stdev,
       max(n_folders) AS max, min(n_folders) AS min, coalesce(sum(n_folders), 0) AS total
FROM x
