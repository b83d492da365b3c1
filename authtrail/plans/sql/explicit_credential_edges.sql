-- Explicit-credential logons grouped by host, acting account, used account and server.
WITH e AS (
  SELECT host, channel, record_id, ts, target_user, subject_user,
         lower(trim(element_at(event_data, 'TargetServerName')[1], ' ' || chr(9) || chr(13) || chr(10))) AS server
  FROM auth_events WHERE event_code = 4648 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
)
SELECT host, nullif(nullif(lower(trim(subject_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS acting_account, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS used_account,
       CASE WHEN server IN ('', '-') THEN NULL ELSE server END AS target_server,
       CAST(count(*) AS BIGINT) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM e GROUP BY 1, 2, 3, 4
