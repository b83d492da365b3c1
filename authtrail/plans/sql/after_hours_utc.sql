-- Successful logons before 08:00 or from 18:00 UTC.
WITH e AS (
  SELECT host, channel, record_id, ts, target_user, src_ip FROM auth_events WHERE event_code = 4624 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
)
SELECT 'after_hours' AS rule, 'Medium' AS severity, ts, host, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account,
       nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip, record_id, CAST(1 AS BIGINT) AS event_count
FROM e WHERE CAST(timezone('UTC', ts) AS TIME) < TIME '08:00:00' OR CAST(timezone('UTC', ts) AS TIME) >= TIME '18:00:00'
