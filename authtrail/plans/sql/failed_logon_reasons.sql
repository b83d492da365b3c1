-- Failed logons per status and sub-status with the meaning of the more specific code.
WITH e AS (
  SELECT host, channel, record_id, ts, target_user, src_ip,
         CASE WHEN lower(trim(element_at(event_data, 'Status')[1], ' ' || chr(9) || chr(13) || chr(10))) IN ('', '-', '0x0') THEN NULL ELSE lower(trim(element_at(event_data, 'Status')[1], ' ' || chr(9) || chr(13) || chr(10))) END AS status,
         CASE WHEN lower(trim(element_at(event_data, 'SubStatus')[1], ' ' || chr(9) || chr(13) || chr(10))) IN ('', '-', '0x0') THEN NULL ELSE lower(trim(element_at(event_data, 'SubStatus')[1], ' ' || chr(9) || chr(13) || chr(10))) END AS sub_status
  FROM auth_events WHERE event_code = 4625 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
), m(code, meaning) AS (VALUES ('0xc0000064','User name does not exist'),('0xc000006a','Wrong password'),
  ('0xc000006d','Bad user name or authentication information'),('0xc000006f','Logon outside allowed hours'),
  ('0xc0000070','Logon from a workstation that is not allowed'),('0xc0000071','Password expired'),
  ('0xc0000072','Account disabled'),('0xc0000133','Clock out of sync with the domain controller'),
  ('0xc000015b','Logon type not granted'),('0xc0000193','Account expired'),
  ('0xc0000224','Password must change at next logon'),('0xc0000234','Account locked out'))
SELECT status, sub_status,
       coalesce((SELECT meaning FROM m WHERE code = sub_status), (SELECT meaning FROM m WHERE code = status)) AS reason,
       CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '')) AS BIGINT) AS accounts,
       CAST(count(DISTINCT nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '')) AS BIGINT) AS sources, CAST(count(DISTINCT host) AS BIGINT) AS hosts
FROM e GROUP BY status, sub_status
