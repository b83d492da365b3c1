-- Accounts created in the investigation window.
WITH e AS (
  SELECT host, channel, record_id, ts, target_user, src_ip FROM auth_events WHERE event_code = 4720 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
)
SELECT 'new_account' AS rule, 'High' AS severity, ts, host, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account,
       nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip, record_id, CAST(1 AS BIGINT) AS event_count
FROM e WHERE ts >= TIMESTAMPTZ '2026-09-10 00:00:00+00' AND ts < TIMESTAMPTZ '2026-09-20 00:00:00+00'
