-- Unique events per logon type with its name.
WITH e AS (SELECT host, channel, record_id, ts, logon_type FROM auth_events QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1)
SELECT logon_type,
       CASE WHEN logon_type IS NULL THEN NULL ELSE coalesce(lt.name, 'Unknown') END AS logon_type_name,
       CAST(count(*) AS BIGINT) AS events
FROM e LEFT JOIN (VALUES (2,'Interactive'),(3,'Network'),(4,'Batch'),(5,'Service'),(7,'Unlock'),(8,'NetworkCleartext'),
  (9,'NewCredentials'),(10,'RemoteInteractive'),(11,'CachedInteractive'),(12,'CachedRemoteInteractive'),
  (13,'CachedUnlock')) AS lt(kind, name) ON e.logon_type = lt.kind
GROUP BY logon_type, lt.name
