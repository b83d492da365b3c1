-- SAM counters of the latest acquisition beside logged failures and last logon.
WITH sam AS (
  SELECT * FROM (
WITH s AS (SELECT * FROM registry_values WHERE hive = 'SAM' AND error IS NULL),
users AS (
  SELECT host, acquisition, ('0x' || regexp_extract(key_path, '([0-9A-Fa-f]{8})$', 1))::BIGINT AS rid,
         (CASE WHEN octet_length(data) >= 58 THEN ('0x' || substr(hex(data), 115, 2) || substr(hex(data), 113, 2))::BIGINT END) AS flags, CASE WHEN (CASE WHEN octet_length(data) >= 16 THEN ('0x' || substr(hex(data), 31, 2) || substr(hex(data), 29, 2) || substr(hex(data), 27, 2) || substr(hex(data), 25, 2) || substr(hex(data), 23, 2) || substr(hex(data), 21, 2) || substr(hex(data), 19, 2) || substr(hex(data), 17, 2))::UBIGINT END) > 0 THEN CAST(make_timestamp(CAST((CASE WHEN octet_length(data) >= 16 THEN ('0x' || substr(hex(data), 31, 2) || substr(hex(data), 29, 2) || substr(hex(data), 27, 2) || substr(hex(data), 25, 2) || substr(hex(data), 23, 2) || substr(hex(data), 21, 2) || substr(hex(data), 19, 2) || substr(hex(data), 17, 2))::UBIGINT END) // 10 AS BIGINT) - 11644473600000000) AS TIMESTAMPTZ) END AS last_login,
         CAST(CASE WHEN octet_length(data) >= 66 THEN ('0x' || substr(hex(data), 131, 2) || substr(hex(data), 129, 2))::BIGINT END AS INTEGER) AS bad_password_count, CAST(CASE WHEN octet_length(data) >= 68 THEN ('0x' || substr(hex(data), 135, 2) || substr(hex(data), 133, 2))::BIGINT END AS INTEGER) AS logon_count
  FROM s WHERE value_name = 'F' AND regexp_full_match(key_path, 'SAM\\Domains\\Account\\Users\\[0-9A-Fa-f]{8}')
), names AS (
  SELECT host, acquisition, value_type AS rid,
         min(lower(trim(regexp_extract(key_path, 'Names\\(.+)$', 1), ' ' || chr(9) || chr(13) || chr(10)))) AS account
  FROM s WHERE value_name = '(default)' AND starts_with(key_path, 'SAM\Domains\Account\Users\Names\')
  GROUP BY ALL
)
SELECT u.host, u.acquisition, u.rid, n.account, (flags & 1) <> 0 AS disabled, (flags & 1024) <> 0 AS locked,
       last_login, bad_password_count, logon_count
FROM users u LEFT JOIN names n ON u.host = n.host AND u.acquisition = n.acquisition AND u.rid = n.rid
  )
), latest AS (SELECT host, max(acquisition) AS acquisition FROM sam GROUP BY host),
e AS (SELECT host, channel, record_id, ts, event_code, target_user FROM auth_events WHERE event_code IN (4624, 4625) QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1),
n AS (SELECT host, ts, event_code, nullif(nullif(lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))), '-'), '') AS account FROM e)
SELECT s.host, s.rid, s.account, s.bad_password_count, s.last_login,
       CAST((SELECT count(*) FROM n WHERE n.host = s.host AND n.account = s.account AND n.event_code = 4625) AS BIGINT) AS logged_failures,
       (SELECT max(ts) FROM n WHERE n.host = s.host AND n.account = s.account AND n.event_code = 4624) AS last_logged_logon
FROM sam s JOIN latest l ON s.host = l.host AND s.acquisition = l.acquisition
WHERE s.account IS NOT NULL
