-- The timeline of two administrator accounts' logons and remote-desktop reconnections in two weeks.
WITH e AS (SELECT host, channel, record_id, ts, event_code, target_user, logon_type, src_ip FROM auth_events QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1)
SELECT row_number() OVER (ORDER BY ts, host, record_id, event_code) AS position, ts, host, record_id, event_code,
       CASE WHEN event_code IS NULL THEN NULL ELSE coalesce(cat.description, 'Unknown') END AS description,
       CASE WHEN event_code IS NULL THEN NULL ELSE coalesce(cat.category, 'Unknown') END AS category,
       nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account,
       CASE WHEN logon_type IS NULL THEN NULL ELSE coalesce(lt.name, 'Unknown') END AS logon_type_name,
       nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip
FROM (SELECT * FROM e WHERE nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') IN ('administrator', 'admin') AND event_code IN (4624, 4625, 4778)
  AND ts >= TIMESTAMPTZ '2026-09-05 00:00:00+00' AND ts < TIMESTAMPTZ '2026-09-19 00:00:00+00') e LEFT JOIN (VALUES (4624,'Successful logon','Authentication'),(4625,'Failed logon attempt','Authentication'),
  (4634,'Account logoff','Session'),(4647,'User-initiated logoff','Session'),
  (4648,'Logon with explicit credentials','Suspicious'),(4672,'Special privileges assigned to new logon','Privilege'),
  (4778,'Remote Desktop session reconnected','RDP'),(4779,'Remote Desktop session disconnected','RDP'),
  (4800,'Workstation locked','Session'),(4801,'Workstation unlocked','Session'),
  (4720,'User account created','Account'),(4722,'User account enabled','Account'),
  (4723,'Password change attempted','Account'),(4724,'Password reset attempted','Account'),
  (4725,'User account disabled','Account'),(4726,'User account deleted','Account'),
  (4728,'Member added to security-enabled global group','Group'),
  (4732,'Member added to security-enabled local group','Group'),
  (4740,'User account locked out','Account'),(4767,'User account unlocked','Account')) AS cat(code, description, category) ON e.event_code = cat.code LEFT JOIN (VALUES (2,'Interactive'),(3,'Network'),(4,'Batch'),(5,'Service'),(7,'Unlock'),(8,'NetworkCleartext'),
  (9,'NewCredentials'),(10,'RemoteInteractive'),(11,'CachedInteractive'),(12,'CachedRemoteInteractive'),
  (13,'CachedUnlock')) AS lt(kind, name) ON e.logon_type = lt.kind
