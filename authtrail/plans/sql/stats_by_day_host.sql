-- Unique events and failures per host and local calendar day.
WITH zones AS (
  SELECT host, min(tz) AS tz FROM host_zones
  WHERE tz IN (SELECT name FROM pg_timezone_names()) GROUP BY host
), e AS (SELECT host, channel, record_id, ts, event_code FROM auth_events QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1)
SELECT e.host, CAST(timezone(coalesce(z.tz, 'UTC'), e.ts) AS DATE) AS local_date, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(CASE WHEN event_code = 4625 THEN 1 ELSE 0 END) AS BIGINT) AS failures
FROM e LEFT JOIN zones z ON e.host = z.host GROUP BY 1, 2
