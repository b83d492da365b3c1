-- Three breakdowns of unique events stacked as (dimension, value, events).
WITH e AS (SELECT host, channel, record_id, ts, event_code, target_user, logon_type FROM auth_events QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1)
SELECT 'event_code' AS dimension, CAST(event_code AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS events FROM e GROUP BY event_code
UNION ALL
SELECT 'account', nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), ''), CAST(count(*) AS BIGINT) FROM e GROUP BY 2
UNION ALL
SELECT 'logon_type', CAST(logon_type AS VARCHAR), CAST(count(*) AS BIGINT) FROM e GROUP BY logon_type
