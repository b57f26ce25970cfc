-- The whole folder analysis in one row.
WITH x AS (
  SELECT mail_fields['UserName'] AS user_name, count(DISTINCT mail_fields['FolderName']) AS n_folders
  FROM mail_records
  WHERE mail_fields['UserName'] IS NOT NULL AND mail_fields['FolderName'] IS NOT NULL
  GROUP BY 1
), s AS (
  SELECT count(n_folders) AS n_users, avg(n_folders) AS mean, stddev_pop(n_folders) AS stdev,
         max(n_folders) AS max, min(n_folders) AS min FROM x
), h AS (
  SELECT CASE WHEN s.min = s.max THEN 0 ELSE least(floor((n_folders - s.min) * 100 / (s.max - s.min)), 99) END::INTEGER AS b,
         count(*) AS cnt
  FROM x, s GROUP BY 1
), dom AS (SELECT range::INTEGER AS b FROM s, range(100) WHERE s.min IS NOT NULL AND (s.min < s.max OR range = 0)),
hist AS (SELECT list(coalesce(h.cnt, 0) ORDER BY dom.b) AS histogram FROM dom LEFT JOIN h USING (b)),
top AS (SELECT list(user_name ORDER BY user_name) AS top_users FROM x WHERE n_folders = (SELECT max FROM s)),
tf AS (
  SELECT list(DISTINCT mail_fields['FolderName'] ORDER BY mail_fields['FolderName']) AS top_folders FROM mail_records
  WHERE mail_fields['UserName'] = (SELECT min(user_name) FROM x WHERE n_folders = (SELECT max FROM s))
    AND mail_fields['FolderName'] IS NOT NULL
), tr AS (
  SELECT count(n_folders) AS trimmed_n, avg(n_folders) AS trimmed_mean, stddev_pop(n_folders) AS trimmed_stdev
  FROM x WHERE n_folders < (SELECT mean + 2 * stdev FROM s)
)
SELECT s.n_users, s.mean, s.stdev, s.max, s.min, coalesce(hist.histogram, []::BIGINT[]) AS histogram,
       coalesce(top.top_users, []::VARCHAR[]) AS top_users, coalesce(tf.top_folders, []::VARCHAR[]) AS top_folders,
       tr.trimmed_n, tr.trimmed_mean, tr.trimmed_stdev
FROM s, hist, top, tf, tr
