-- Records, senders and time span per subject with reply/forward markers stripped.
WITH k AS (
  SELECT lower(regexp_replace(
           regexp_replace(subject, '(?i)^([ \t\n\x0B\f\r]*(re|fw|fwd)[ \t\n\x0B\f\r]*:)+', ''),
           '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS thread,
         uuid, from_addr, date_utc_epoch
  FROM mail_records
)
SELECT thread, count(DISTINCT uuid) AS n, count(DISTINCT from_addr) AS n_senders,
       epoch_ms(min(date_utc_epoch)) AS first_sent, epoch_ms(max(date_utc_epoch)) AS last_sent
FROM k WHERE thread IS NOT NULL AND thread <> '' GROUP BY 1
