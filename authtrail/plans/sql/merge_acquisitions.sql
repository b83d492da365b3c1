-- Earliest acquisition's copy of each event identity.
SELECT record_id, ts, host, acquisition, event_code, channel, target_user, subject_user, logon_id, logon_type, src_ip, target_domain, event_data FROM (
  SELECT *, row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) AS rn FROM auth_events
) WHERE rn = 1
