-- Per-host profile; acquisitions are counted over all rows, copies included.
WITH e AS (SELECT host, channel, record_id, ts, event_code, target_user FROM auth_events QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1),
a AS (SELECT host, count(DISTINCT acquisition) AS acquisitions FROM auth_events GROUP BY host)
SELECT e.host, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(CASE WHEN event_code = 4624 THEN 1 ELSE 0 END) AS BIGINT) AS logons,
       CAST(sum(CASE WHEN event_code = 4625 THEN 1 ELSE 0 END) AS BIGINT) AS failures,
       CAST(count(DISTINCT nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '')) AS BIGINT) AS distinct_accounts,
       min(ts) AS first_ts, max(ts) AS last_ts, CAST(any_value(a.acquisitions) AS BIGINT) AS acquisitions
FROM e JOIN a ON e.host = a.host GROUP BY e.host
