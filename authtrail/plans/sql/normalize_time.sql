-- Each row's instant with the wall clock of its host's zone.
WITH zones AS (
  SELECT host, min(tz) AS tz FROM host_zones
  WHERE tz IN (SELECT name FROM pg_timezone_names()) GROUP BY host
)
SELECT a.host, a.record_id, a.ts, coalesce(z.tz, 'UTC') AS tz,
       timezone(coalesce(z.tz, 'UTC'), a.ts) AS local_ts,
       strftime(timezone(coalesce(z.tz, 'UTC'), a.ts), '%Y-%m-%d %H:%M:%S') AS local_text
FROM auth_events a LEFT JOIN zones z ON a.host = z.host
