-- Findings per case over the trimmed, lower-cased hosts of each case.
WITH findings AS (
  SELECT * FROM (
WITH e AS (
  SELECT host, channel, record_id, ts, target_user, src_ip
  FROM auth_events WHERE event_code = 4625 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
), n AS (
  SELECT host, record_id, ts,
         nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account,
         nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip
  FROM e
), f AS (
  SELECT a.host, a.record_id, a.ts, a.account, a.src_ip, count(*) AS c
  FROM n a JOIN n b
    ON a.account = b.account AND b.ts >= a.ts - INTERVAL 300 SECOND AND b.ts <= a.ts
  GROUP BY a.host, a.record_id, a.ts, a.account, a.src_ip
)
SELECT 'brute_force' AS rule, 'High' AS severity, ts, host, account, src_ip, record_id,
       CAST(c AS BIGINT) AS event_count
FROM f WHERE c >= 5
  )
  UNION ALL
  SELECT * FROM (
WITH e AS (
  SELECT host, channel, record_id, ts, target_user, src_ip FROM auth_events WHERE event_code = 4624 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
)
SELECT 'after_hours' AS rule, 'Medium' AS severity, ts, host, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account,
       nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip, record_id, CAST(1 AS BIGINT) AS event_count
FROM e WHERE CAST(timezone('UTC', ts) AS TIME) < TIME '08:00:00' OR CAST(timezone('UTC', ts) AS TIME) >= TIME '18:00:00'
  )
  UNION ALL
  SELECT * FROM (
WITH p AS (
  SELECT nullif(nullif(lower(trim(account, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account, nullif(lower(trim(host, ' ' || chr(9) || chr(13) || chr(10))), '') AS host
  FROM privileged
), g AS (
  SELECT host, channel, record_id, ts, target_user, src_ip FROM auth_events WHERE event_code = 4672 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
), n AS (
  SELECT host, record_id, ts, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account, nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip FROM g
), pe AS (
  SELECT 'privilege_escalation' AS rule, 'High' AS severity, ts, host, account, src_ip, record_id,
         CAST(1 AS BIGINT) AS event_count
  FROM n WHERE account IS NOT NULL AND account NOT IN ('system', 'local service', 'network service')
    AND NOT EXISTS (SELECT 1 FROM p WHERE p.account = n.account AND (p.host IS NULL OR p.host = n.host))
)
SELECT rule, severity, ts, host, account, src_ip, record_id, event_count FROM pe
  )
  UNION ALL
  SELECT * FROM (
WITH e AS (
  SELECT host, channel, record_id, ts, target_user, src_ip FROM auth_events WHERE event_code = 4648 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
)
SELECT 'lateral_movement' AS rule, 'High' AS severity, ts, host, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account,
       nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip, record_id, CAST(1 AS BIGINT) AS event_count
FROM e 
  )
  UNION ALL
  SELECT * FROM (
WITH e AS (
  SELECT host, channel, record_id, ts, target_user, src_ip FROM auth_events WHERE event_code = 4740 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
)
SELECT 'account_lockout' AS rule, 'Medium' AS severity, ts, host, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account,
       nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip, record_id, CAST(1 AS BIGINT) AS event_count
FROM e 
  )
  UNION ALL
  SELECT * FROM (
WITH r AS (
  SELECT host, channel, record_id, ts, target_user, src_ip FROM auth_events WHERE event_code = 4778 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
), rn AS (
  SELECT host, record_id, ts, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account, nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip FROM r
), rq AS (SELECT * FROM rn WHERE account IS NOT NULL AND src_ip IS NOT NULL),
kn AS (SELECT DISTINCT nullif(nullif(lower(trim(account, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account, nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip FROM known),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account, src_ip ORDER BY ts, host, record_id) AS k FROM rq
), rdp AS (
  SELECT 'rdp_unknown_source' AS rule, 'Medium' AS severity, ts, host, account, src_ip, record_id,
         CAST(1 AS BIGINT) AS event_count
  FROM ranked x WHERE k = 1 AND NOT EXISTS (
    SELECT 1 FROM kn WHERE kn.account = x.account AND kn.src_ip = x.src_ip)
)
SELECT rule, severity, ts, host, account, src_ip, record_id, event_count FROM rdp
  )
  UNION ALL
  SELECT * FROM (
WITH e AS (
  SELECT host, channel, record_id, ts, target_user, src_ip FROM auth_events WHERE event_code = 4720 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
)
SELECT 'new_account' AS rule, 'High' AS severity, ts, host, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account,
       nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip, record_id, CAST(1 AS BIGINT) AS event_count
FROM e 
  )
  UNION ALL
  SELECT * FROM (
WITH e AS (
  SELECT host, channel, record_id, ts, target_user, subject_user, src_ip
  FROM auth_events WHERE event_code IN (4720, 4726) QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
), n AS (
  SELECT host, record_id, ts, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account, nullif(nullif(lower(trim(subject_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS subject,
         nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip FROM e
), f AS (
  SELECT a.host, a.record_id, a.ts, a.subject AS account, a.src_ip, count(*) AS c
  FROM n a JOIN n b ON a.host = b.host AND a.subject = b.subject
   AND b.ts >= a.ts - INTERVAL 600 SECOND AND b.ts <= a.ts
  GROUP BY a.host, a.record_id, a.ts, a.subject, a.src_ip
)
SELECT 'mass_account_change' AS rule, 'High' AS severity, ts, host, account, src_ip, record_id,
       CAST(c AS BIGINT) AS event_count
FROM f WHERE c >= 3
  )
  UNION ALL
  SELECT * FROM (
WITH e AS (
  SELECT host, channel, record_id, ts, target_user, subject_user, src_ip
  FROM auth_events WHERE event_code IN (4801) QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
), n AS (
  SELECT host, record_id, ts, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account, nullif(nullif(lower(trim(subject_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS subject,
         nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip FROM e
), f AS (
  SELECT a.host, a.record_id, a.ts, a.account AS account, a.src_ip, count(*) AS c
  FROM n a JOIN n b ON a.host = b.host AND a.account = b.account
   AND b.ts >= a.ts - INTERVAL 300 SECOND AND b.ts <= a.ts
  GROUP BY a.host, a.record_id, a.ts, a.account, a.src_ip
)
SELECT 'repeated_unlock' AS rule, 'Medium' AS severity, ts, host, account, src_ip, record_id,
       CAST(c AS BIGINT) AS event_count
FROM f WHERE c >= 3
  )
), c AS (
  SELECT case_number, min(investigator) AS investigator, min(report_date) AS report_date FROM cases GROUP BY case_number
), ch AS (
  SELECT DISTINCT case_number, lower(trim(host, ' ' || chr(9) || chr(13) || chr(10))) AS host FROM cases
)
SELECT ch.case_number, c.investigator, c.report_date, f.rule, f.severity, CAST(count(*) AS BIGINT) AS findings,
       CAST(count(DISTINCT f.host) AS BIGINT) AS hosts, CAST(count(DISTINCT f.account) AS BIGINT) AS accounts,
       min(f.ts) AS first_ts, max(f.ts) AS last_ts
FROM findings f JOIN ch ON f.host = ch.host JOIN c ON c.case_number = ch.case_number
GROUP BY ch.case_number, c.investigator, c.report_date, f.rule, f.severity
