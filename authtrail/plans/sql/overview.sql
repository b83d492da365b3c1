-- Headline numbers over unique events.
WITH e AS (SELECT host, channel, record_id, ts, target_user FROM auth_events QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1)
SELECT CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(DISTINCT nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '')) AS BIGINT) AS distinct_accounts,
       CAST(count(DISTINCT host) AS BIGINT) AS distinct_hosts,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM e
