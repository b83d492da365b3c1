-- Sessions missing one end.
WITH e AS (
  SELECT host, channel, record_id, ts, event_code, target_user, logon_id, logon_type, src_ip
  FROM auth_events WHERE event_code IN (4624, 4634, 4647) QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
), n AS (
  SELECT host, record_id, ts, event_code, logon_type, CASE WHEN lower(trim(logon_id, ' ' || chr(9) || chr(13) || chr(10))) IN ('-', '') THEN NULL WHEN regexp_full_match(lower(trim(logon_id, ' ' || chr(9) || chr(13) || chr(10))), '0x[0-9a-f]+') THEN '0x' || coalesce(nullif(ltrim(substr(lower(trim(logon_id, ' ' || chr(9) || chr(13) || chr(10))), 3), '0'), ''), '0') ELSE lower(trim(logon_id, ' ' || chr(9) || chr(13) || chr(10))) END AS lid,
         nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account, nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip FROM e
), k AS (
  SELECT *, sum(CASE WHEN event_code = 4624 THEN 1 ELSE 0 END)
              OVER (PARTITION BY host, lid ORDER BY ts, record_id ROWS UNBOUNDED PRECEDING) AS s
  FROM n WHERE lid IS NOT NULL
), logons AS (SELECT * FROM k WHERE event_code = 4624),
firstoff AS (
  SELECT host, lid, s, arg_min(ts, (ts, record_id)) AS off_ts, arg_min(event_code, (ts, record_id)) AS off_code,
         arg_min(account, (ts, record_id)) AS first_account
  FROM k WHERE event_code <> 4624 GROUP BY host, lid, s
), sessions AS (
  SELECT l.host, l.lid AS logon_id, l.account, l.logon_type, l.src_ip, l.ts AS logon_ts, f.off_ts AS logoff_ts,
         f.off_code AS logoff_code,
         CASE WHEN f.off_ts IS NOT NULL THEN epoch_us(f.off_ts) - epoch_us(l.ts) END AS duration_us,
         CASE WHEN f.off_ts IS NOT NULL THEN 'closed' ELSE 'no_logoff' END AS status
  FROM logons l LEFT JOIN firstoff f ON l.host = f.host AND l.lid = f.lid AND l.s = f.s
  UNION ALL
  SELECT host, lid, account, NULL, NULL, NULL, ts, event_code, NULL, 'no_logon'
  FROM k WHERE s = 0 AND event_code <> 4624
  UNION ALL
  SELECT host, NULL, account,
         CASE WHEN event_code = 4624 THEN logon_type END, CASE WHEN event_code = 4624 THEN src_ip END,
         CASE WHEN event_code = 4624 THEN ts END, CASE WHEN event_code <> 4624 THEN ts END,
         CASE WHEN event_code <> 4624 THEN event_code END, NULL,
         CASE WHEN event_code = 4624 THEN 'no_logoff' ELSE 'no_logon' END
  FROM n WHERE lid IS NULL
)
SELECT host, logon_id, account, CAST(logon_type AS INTEGER) AS logon_type, src_ip, logon_ts, logoff_ts, CAST(logoff_code AS INTEGER) AS logoff_code, CAST(duration_us AS BIGINT) AS duration_us, status FROM sessions WHERE status IN ('no_logoff', 'no_logon')
