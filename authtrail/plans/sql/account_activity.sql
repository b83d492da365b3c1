-- Successful logons per host and normalised account.
WITH u AS (SELECT host, channel, record_id, ts, target_user, src_ip, logon_type FROM auth_events WHERE event_code = 4624 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1)
SELECT host, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account, CAST(count(*) AS BIGINT) AS logons, min(ts) AS first_logon,
       max(ts) AS last_logon, CAST(count(DISTINCT nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '')) AS BIGINT) AS sources,
       CAST(count(DISTINCT logon_type) AS BIGINT) AS logon_types
FROM u WHERE nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') IS NOT NULL GROUP BY 1, 2
