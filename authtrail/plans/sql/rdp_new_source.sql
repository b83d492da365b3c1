-- First reconnection of each account and address pair absent from the baseline.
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
