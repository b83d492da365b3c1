-- The twenty addresses with most failed logons.
WITH e AS (SELECT host, channel, record_id, ts, target_user, src_ip FROM auth_events WHERE event_code = 4625 QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1),
s AS (
  SELECT nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') AS src_ip, count(*) AS failures,
         count(DISTINCT nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '')) AS accounts, count(DISTINCT host) AS hosts
  FROM e WHERE nullif(nullif(CASE WHEN starts_with(src_ip, '::ffff:') THEN substr(src_ip, 8) ELSE src_ip END, '-'), '') IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, src_ip) AS INTEGER) AS rank, src_ip,
       CAST(failures AS BIGINT) AS failures, CAST(accounts AS BIGINT) AS accounts, CAST(hosts AS BIGINT) AS hosts
FROM s ORDER BY failures DESC, src_ip LIMIT 20
