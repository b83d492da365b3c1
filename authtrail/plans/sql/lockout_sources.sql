-- Failures for the locked account, from any host, in the 1800 s up to each lockout, per source.
WITH u AS (
  SELECT host, channel, record_id, ts, event_code, target_user, src_ip FROM auth_events WHERE event_code IN (4740, 4625) QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
), n AS (
  SELECT host, record_id, ts, event_code, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account, nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip FROM u
), l AS (SELECT host, record_id, ts, account FROM n WHERE event_code = 4740 AND account IS NOT NULL),
f AS (SELECT host, ts, account, src_ip FROM n WHERE event_code = 4625 AND account IS NOT NULL)
SELECT l.host AS lockout_host, l.record_id AS lockout_record_id, l.ts AS lockout_ts, l.account, f.src_ip,
       CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT f.host) AS BIGINT) AS hosts,
       min(f.ts) AS first_failure, max(f.ts) AS last_failure
FROM l JOIN f ON l.account = f.account AND f.ts >= l.ts - INTERVAL 1800 SECOND AND f.ts <= l.ts
GROUP BY 1, 2, 3, 4, 5
