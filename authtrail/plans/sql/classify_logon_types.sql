-- Logon mechanism name and the cleartext-network risk flag per row.
SELECT host, record_id, ts, event_code, logon_type,
       CASE WHEN logon_type IS NULL THEN NULL ELSE coalesce(lt.name, 'Unknown') END AS logon_type_name,
       CASE WHEN logon_type IS NULL THEN NULL ELSE logon_type = 8 END AS is_high_risk
FROM auth_events LEFT JOIN (VALUES (2,'Interactive'),(3,'Network'),(4,'Batch'),(5,'Service'),(7,'Unlock'),(8,'NetworkCleartext'),
  (9,'NewCredentials'),(10,'RemoteInteractive'),(11,'CachedInteractive'),(12,'CachedRemoteInteractive'),
  (13,'CachedUnlock')) AS lt(kind, name) ON auth_events.logon_type = lt.kind
