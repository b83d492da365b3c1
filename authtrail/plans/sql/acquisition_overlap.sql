-- Records per acquisition and those also present in another acquisition of the host.
WITH ids AS (SELECT DISTINCT acquisition, host, channel, record_id, ts FROM auth_events),
multi AS (SELECT host FROM ids GROUP BY host HAVING count(DISTINCT acquisition) >= 2)
SELECT a.host, a.acquisition, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM ids b WHERE b.host = a.host AND b.channel = a.channel AND b.record_id = a.record_id
           AND b.ts = a.ts AND b.acquisition <> a.acquisition)) AS BIGINT) AS shared,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ids a WHERE a.host IN (SELECT host FROM multi)
GROUP BY a.host, a.acquisition
