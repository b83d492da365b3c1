-- Catalogue description and category per row, 'Unknown' for unlisted codes.
SELECT host, record_id, ts, event_code,
       CASE WHEN event_code IS NULL THEN NULL ELSE coalesce(cat.description, 'Unknown') END AS description,
       CASE WHEN event_code IS NULL THEN NULL ELSE coalesce(cat.category, 'Unknown') END AS category
FROM auth_events LEFT JOIN (VALUES (4624,'Successful logon','Authentication'),(4625,'Failed logon attempt','Authentication'),
  (4634,'Account logoff','Session'),(4647,'User-initiated logoff','Session'),
  (4648,'Logon with explicit credentials','Suspicious'),(4672,'Special privileges assigned to new logon','Privilege'),
  (4778,'Remote Desktop session reconnected','RDP'),(4779,'Remote Desktop session disconnected','RDP'),
  (4800,'Workstation locked','Session'),(4801,'Workstation unlocked','Session'),
  (4720,'User account created','Account'),(4722,'User account enabled','Account'),
  (4723,'Password change attempted','Account'),(4724,'Password reset attempted','Account'),
  (4725,'User account disabled','Account'),(4726,'User account deleted','Account'),
  (4728,'Member added to security-enabled global group','Group'),
  (4732,'Member added to security-enabled local group','Group'),
  (4740,'User account locked out','Account'),(4767,'User account unlocked','Account')) AS cat(code, description, category) ON auth_events.event_code = cat.code
