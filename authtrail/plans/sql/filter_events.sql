-- The administrator's network and remote logons and failures in the week from 5 September.
SELECT record_id, ts, host, acquisition, event_code, channel, target_user, subject_user, logon_id, logon_type, src_ip, target_domain, event_data FROM auth_events
WHERE lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))) IN ('administrator')
  AND event_code IN (4624, 4625) AND logon_type IN (3, 10)
  AND ts >= TIMESTAMPTZ '2026-09-05 00:00:00+00' AND ts < TIMESTAMPTZ '2026-09-12 00:00:00+00'
