-- Successful logons outside 08:00-18:00 on the wall clock of the host's zone.
WITH zones AS (
  SELECT host, min(tz) AS tz FROM host_zones
  WHERE tz IN (SELECT name FROM pg_timezone_names()) GROUP BY host
), e AS (
  SELECT host, channel, record_id, ts, target_user, src_ip FROM auth_events WHERE event_code = 4624 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
), l AS (
  SELECT e.*, CAST(timezone(coalesce(z.tz, 'UTC'), e.ts) AS TIME) AS t FROM e LEFT JOIN zones z ON e.host = z.host
)
SELECT 'after_hours' AS rule, 'Medium' AS severity, ts, host, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account,
       nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip, record_id, CAST(1 AS BIGINT) AS event_count
FROM l WHERE t < TIME '08:00:00' OR t >= TIME '18:00:00'
