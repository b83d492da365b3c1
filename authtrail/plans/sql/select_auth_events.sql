-- Rows whose event ID is in the twenty-code catalogue, unchanged.
SELECT record_id, ts, host, acquisition, event_code, channel, target_user, subject_user, logon_id, logon_type, src_ip, target_domain, event_data FROM auth_events WHERE event_code IN (4624, 4625, 4634, 4647, 4648, 4672, 4778, 4779, 4800, 4801, 4720, 4722, 4723, 4724, 4725, 4726, 4728, 4732, 4740, 4767)
