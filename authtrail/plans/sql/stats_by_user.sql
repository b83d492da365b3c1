-- Unique events, successes and failures per normalised account.
WITH e AS (SELECT host, channel, record_id, ts, event_code, target_user FROM auth_events QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1)
SELECT nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(CASE WHEN event_code = 4624 THEN 1 ELSE 0 END) AS BIGINT) AS successes,
       CAST(sum(CASE WHEN event_code = 4625 THEN 1 ELSE 0 END) AS BIGINT) AS failures
FROM e GROUP BY 1
