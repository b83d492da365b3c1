-- Unique events per UTC day and event ID.
WITH e AS (SELECT host, channel, record_id, ts, event_code FROM auth_events QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1)
SELECT CAST(date_trunc('day', timezone('UTC', ts)) AS TIMESTAMP) AS bucket, event_code, CAST(count(*) AS BIGINT) AS events
FROM e GROUP BY 1, 2
