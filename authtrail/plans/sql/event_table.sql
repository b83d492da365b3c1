-- One row per event identity with five payload fields as columns.
SELECT host, channel, record_id, ts, event_code,
       element_at(event_data, 'TargetUserName')[1] AS target_user_name,
       element_at(event_data, 'IpAddress')[1] AS ip_address,
       element_at(event_data, 'LogonType')[1] AS logon_type_text,
       element_at(event_data, 'WorkstationName')[1] AS workstation_name,
       element_at(event_data, 'Status')[1] AS status
FROM auth_events QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
