-- Attacks on an account: brute-force findings no more than 300 s apart, with the reaction that followed.
WITH found AS (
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
), apart AS (
  SELECT *, lag(ts) OVER (PARTITION BY account ORDER BY ts) AS earlier FROM found
), numbered AS (
  SELECT *, sum(CASE WHEN earlier IS NULL OR ts > earlier + INTERVAL 300 SECOND THEN 1 ELSE 0 END)
              OVER (PARTITION BY account ORDER BY ts) AS attack FROM apart
), spans AS (
  SELECT account, attack, min(ts) AS begins, max(ts) AS ends FROM numbered GROUP BY account, attack
), seen AS (
  SELECT host, record_id, ts, event_code, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account, nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS ip FROM (
    SELECT * FROM auth_events WHERE event_code IN (4624, 4625, 4740) QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1)
), attacks AS (
  SELECT s.account, s.attack, s.begins, min(e.ts) AS first_ts, max(e.ts) AS last_ts, count(*) AS failures,
         count(DISTINCT e.host) AS hosts, count(DISTINCT e.ip) AS sources, list(DISTINCT e.ip) AS ips
  FROM spans s JOIN seen e ON e.account = s.account AND e.event_code = 4625
   AND e.ts >= s.begins - INTERVAL 300 SECOND AND e.ts <= s.ends
  GROUP BY s.account, s.attack, s.begins
), lockouts AS (
  SELECT a.account, a.attack, min(e.ts) AS ts FROM attacks a JOIN seen e ON e.account = a.account AND e.event_code = 4740
   AND e.ts >= a.begins AND e.ts <= a.last_ts + INTERVAL 3600 SECOND GROUP BY a.account, a.attack
), logons AS (
  SELECT a.account, a.attack, e.ts, e.host, e.ip FROM attacks a JOIN seen e ON e.account = a.account AND e.event_code = 4624
   AND e.ts >= a.begins AND e.ts <= a.last_ts + INTERVAL 3600 SECOND
  QUALIFY row_number() OVER (PARTITION BY a.account, a.attack ORDER BY e.ts, e.host, e.record_id) = 1
)
SELECT a.account, a.first_ts, a.last_ts, a.failures, a.hosts, a.sources, k.ts AS lockout_ts, g.ts AS success_ts,
       g.host AS success_host, g.ip AS success_ip,
       CASE WHEN g.ts IS NULL THEN NULL ELSE coalesce(list_contains(a.ips, g.ip), false) END AS from_attacker
FROM attacks a LEFT JOIN lockouts k ON k.account = a.account AND k.attack = a.attack
LEFT JOIN logons g ON g.account = a.account AND g.attack = a.attack
