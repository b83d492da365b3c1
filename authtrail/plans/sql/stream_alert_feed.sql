-- The five single-event rules over the whole table.
WITH alerts AS (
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
WITH e AS (
  SELECT host, channel, record_id, ts, target_user, src_ip FROM auth_events WHERE event_code = 4720 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
)
SELECT 'new_account' AS rule, 'High' AS severity, ts, host, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account,
       nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip, record_id, CAST(1 AS BIGINT) AS event_count
FROM e 
  )
)
SELECT rule, severity, ts, host, account, src_ip, record_id, event_count FROM alerts
