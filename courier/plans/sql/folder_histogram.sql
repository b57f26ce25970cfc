-- 100 equal-width buckets of folders per user from min to max, empty buckets included.
WITH x AS (
  SELECT mail_fields['UserName'] AS user_name, count(DISTINCT mail_fields['FolderName']) AS n_folders
  FROM mail_records
  WHERE mail_fields['UserName'] IS NOT NULL AND mail_fields['FolderName'] IS NOT NULL
  GROUP BY 1
), b AS (SELECT min(n_folders) AS lo, max(n_folders) AS hi FROM x),
dom AS (SELECT range::INTEGER AS bucket FROM b, range(100) WHERE lo IS NOT NULL AND (lo < hi OR range = 0)),
c AS (
  SELECT CASE WHEN lo = hi THEN 0 ELSE least(floor((n_folders - lo) * 100 / (hi - lo)), 99) END::INTEGER AS bucket,
         count(*) AS cnt
  FROM x, b GROUP BY 1
)
SELECT dom.bucket,
       CASE WHEN lo = hi THEN lo ELSE lo + dom.bucket * (hi - lo) / 100.0 END::DOUBLE AS lower,
       CASE WHEN lo = hi THEN lo ELSE lo + (dom.bucket + 1) * (hi - lo) / 100.0 END::DOUBLE AS upper,
       coalesce(cnt, 0) AS n
FROM dom CROSS JOIN b LEFT JOIN c ON c.bucket = dom.bucket
