-- Facts of the control set named by Select\Current.
WITH s AS (SELECT * FROM registry_values WHERE hive = 'SYSTEM' AND error IS NULL),
hosts AS (SELECT DISTINCT host, acquisition FROM s),
cur AS (SELECT host, acquisition, CAST(min(CASE WHEN octet_length(data) >= 4 THEN ('0x' || substr(hex(data), 7, 2) || substr(hex(data), 5, 2) || substr(hex(data), 3, 2) || substr(hex(data), 1, 2))::BIGINT END) AS INTEGER) AS control_set FROM s
        WHERE key_path = 'Select' AND value_name = 'Current' GROUP BY ALL),
live AS (
  SELECT s.*, 'ControlSet' || lpad(CAST(c.control_set AS VARCHAR), 3, '0') || '\' AS prefix
  FROM s JOIN cur c ON s.host = c.host AND s.acquisition = c.acquisition
)
SELECT h.host, h.acquisition, c.control_set,
  (SELECT max(CASE WHEN l.data IS NOT NULL THEN array_to_string(list_transform(list_slice(list_transform(range(octet_length(l.data) // 2), lambda i: ('0x' || substr(hex(l.data), 4 * i + 3, 2) || substr(hex(l.data), 4 * i + 1, 2))::INTEGER), 1, coalesce(nullif(list_position(list_transform(range(octet_length(l.data) // 2), lambda i: ('0x' || substr(hex(l.data), 4 * i + 3, 2) || substr(hex(l.data), 4 * i + 1, 2))::INTEGER), 0), 0) - 1, len(list_transform(range(octet_length(l.data) // 2), lambda i: ('0x' || substr(hex(l.data), 4 * i + 3, 2) || substr(hex(l.data), 4 * i + 1, 2))::INTEGER)))), lambda c: chr(c)), '') END) FROM live l WHERE l.host = h.host AND l.acquisition = h.acquisition
     AND l.key_path = l.prefix || 'Control\ComputerName\ComputerName' AND l.value_name = 'ComputerName') AS computer_name,
  (SELECT max(CASE WHEN l.data IS NOT NULL THEN array_to_string(list_transform(list_slice(list_transform(range(octet_length(l.data) // 2), lambda i: ('0x' || substr(hex(l.data), 4 * i + 3, 2) || substr(hex(l.data), 4 * i + 1, 2))::INTEGER), 1, coalesce(nullif(list_position(list_transform(range(octet_length(l.data) // 2), lambda i: ('0x' || substr(hex(l.data), 4 * i + 3, 2) || substr(hex(l.data), 4 * i + 1, 2))::INTEGER), 0), 0) - 1, len(list_transform(range(octet_length(l.data) // 2), lambda i: ('0x' || substr(hex(l.data), 4 * i + 3, 2) || substr(hex(l.data), 4 * i + 1, 2))::INTEGER)))), lambda c: chr(c)), '') END) FROM live l WHERE l.host = h.host AND l.acquisition = h.acquisition
     AND l.key_path = l.prefix || 'Control\TimeZoneInformation' AND l.value_name = 'TimeZoneKeyName') AS time_zone,
  (SELECT max(CASE WHEN (CASE WHEN octet_length(l.data) >= 8 THEN ('0x' || substr(hex(l.data), 15, 2) || substr(hex(l.data), 13, 2) || substr(hex(l.data), 11, 2) || substr(hex(l.data), 9, 2) || substr(hex(l.data), 7, 2) || substr(hex(l.data), 5, 2) || substr(hex(l.data), 3, 2) || substr(hex(l.data), 1, 2))::UBIGINT END) > 0 THEN CAST(make_timestamp(CAST((CASE WHEN octet_length(l.data) >= 8 THEN ('0x' || substr(hex(l.data), 15, 2) || substr(hex(l.data), 13, 2) || substr(hex(l.data), 11, 2) || substr(hex(l.data), 9, 2) || substr(hex(l.data), 7, 2) || substr(hex(l.data), 5, 2) || substr(hex(l.data), 3, 2) || substr(hex(l.data), 1, 2))::UBIGINT END) // 10 AS BIGINT) - 11644473600000000) AS TIMESTAMPTZ) END) FROM live l WHERE l.host = h.host AND l.acquisition = h.acquisition
     AND l.key_path = l.prefix || 'Control\Windows' AND l.value_name = 'ShutdownTime') AS last_shutdown
FROM hosts h LEFT JOIN cur c ON h.host = c.host AND h.acquisition = c.acquisition
