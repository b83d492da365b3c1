-- The exported selection as text: ISO UTC times, sorted-key JSON payloads, formula-safe text.
WITH r AS (
  SELECT * FROM auth_events
  WHERE lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))) IN ('administrator')
    AND event_code IN (4624, 4625) AND logon_type IN (3, 10)
    AND ts >= TIMESTAMPTZ '2026-09-05 00:00:00+00' AND ts < TIMESTAMPTZ '2026-09-12 00:00:00+00'
)
SELECT CAST(record_id AS VARCHAR) AS record_id,
       strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%fZ') AS ts,
       CASE WHEN regexp_matches(host, '^[=+@' || chr(9) || chr(13) || ']') THEN '''' || host ELSE host END AS host,
       CAST(event_code AS VARCHAR) AS event_code,
       CASE WHEN regexp_matches(target_user, '^[=+@' || chr(9) || chr(13) || ']') THEN '''' || target_user ELSE target_user END AS target_user,
       CASE WHEN regexp_matches(src_ip, '^[=+@' || chr(9) || chr(13) || ']') THEN '''' || src_ip ELSE src_ip END AS src_ip,
       CAST(to_json(map_from_entries(list_sort(map_entries(event_data)))) AS VARCHAR) AS event_data
FROM r
