-- Failed logons with five or more failures for the same normalised account in the
-- closed frame [ts - 300 s, ts], counted by a self-join rather than a window.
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
