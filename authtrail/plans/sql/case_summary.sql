-- Per case: hosts, events, sessions and findings, and the sentence that words them.
WITH assigned AS (SELECT DISTINCT case_number, nullif(lower(trim(host, ' ' || chr(9) || chr(13) || chr(10))), '') AS host FROM cases WHERE nullif(lower(trim(host, ' ' || chr(9) || chr(13) || chr(10))), '') IS NOT NULL),
found AS (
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
)
SELECT rule, severity, ts, host, account, src_ip, record_id, event_count FROM findings
), paired AS (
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
SELECT host, logon_id, account, CAST(logon_type AS INTEGER) AS logon_type, src_ip, logon_ts, logoff_ts, CAST(logoff_code AS INTEGER) AS logoff_code, CAST(duration_us AS BIGINT) AS duration_us, status FROM sessions
), seen AS (SELECT DISTINCT host, channel, record_id, ts FROM auth_events), figures AS (
SELECT c.case_number,
  (SELECT count(*) FROM assigned a WHERE a.case_number = c.case_number) AS hosts,
  (SELECT count(*) FROM seen JOIN assigned a USING (host) WHERE a.case_number = c.case_number) AS events,
  (SELECT min(ts) FROM seen JOIN assigned a USING (host) WHERE a.case_number = c.case_number) AS first_ts,
  (SELECT max(ts) FROM seen JOIN assigned a USING (host) WHERE a.case_number = c.case_number) AS last_ts,
  (SELECT count(*) FROM paired JOIN assigned a USING (host) WHERE a.case_number = c.case_number AND status = 'closed') AS closed_sessions,
  (SELECT count(*) FROM paired JOIN assigned a USING (host) WHERE a.case_number = c.case_number AND status != 'closed') AS orphans,
  (SELECT count(*) FROM found JOIN assigned a USING (host) WHERE a.case_number = c.case_number AND severity = 'High') AS high_findings,
  (SELECT count(*) FROM found JOIN assigned a USING (host) WHERE a.case_number = c.case_number AND severity = 'Medium') AS medium_findings
FROM (SELECT DISTINCT case_number FROM cases) c
), top AS (
  SELECT case_number, rule, count(*) AS n FROM found JOIN assigned USING (host) GROUP BY case_number, rule
  QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY count(*) DESC, rule DESC) = 1
)
SELECT f.*, 'The case covers ' || hosts || ' host(s) with ' || events || ' recorded event(s)'
  || CASE WHEN events > 0 THEN ' between ' || strftime(timezone('UTC', first_ts), '%Y-%m-%d %H:%M:%S') || ' and ' || strftime(timezone('UTC', last_ts), '%Y-%m-%d %H:%M:%S') || ' UTC' ELSE '' END
  || '. There were ' || high_findings || ' high-severity and ' || medium_findings || ' medium-severity finding(s).'
  || coalesce(' The rule with the most findings was ' || replace(rule, '_', ' ') || ' (' || n || ').', '') AS summary
FROM figures f LEFT JOIN top t ON t.case_number = f.case_number
