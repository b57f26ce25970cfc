-- Records and distinct senders by mailbox user, folder and month, at every level.
WITH m AS (
  SELECT uuid, any_value(mail_fields['UserName']) AS user_name, any_value(mail_fields['FolderName']) AS folder_name,
         date_trunc('month', epoch_ms(any_value(date_utc_epoch)))::DATE AS month, any_value(from_addr) AS from_addr
  FROM mail_records GROUP BY uuid
)
SELECT user_name, folder_name, month, grouping(user_name) = 0 AS per_user, grouping(folder_name) = 0 AS per_folder,
       grouping(month) = 0 AS per_month, count(*) AS n_mails, count(DISTINCT from_addr) AS n_senders
FROM m GROUP BY CUBE (user_name, folder_name, month) HAVING count(*) > 0
