-- Cache slots NL$1..NL$10 whose name length is positive.
WITH c AS (
  SELECT host, acquisition, CAST(substr(value_name, 4) AS INTEGER) AS slot, CAST(CASE WHEN octet_length(data) >= 2 THEN ('0x' || substr(hex(data), 3, 2) || substr(hex(data), 1, 2))::BIGINT END AS INTEGER) AS name_length,
         CASE WHEN octet_length(data) >= 40 THEN CASE WHEN (CASE WHEN octet_length(data) >= 40 THEN ('0x' || substr(hex(data), 79, 2) || substr(hex(data), 77, 2) || substr(hex(data), 75, 2) || substr(hex(data), 73, 2) || substr(hex(data), 71, 2) || substr(hex(data), 69, 2) || substr(hex(data), 67, 2) || substr(hex(data), 65, 2))::UBIGINT END) > 0 THEN CAST(make_timestamp(CAST((CASE WHEN octet_length(data) >= 40 THEN ('0x' || substr(hex(data), 79, 2) || substr(hex(data), 77, 2) || substr(hex(data), 75, 2) || substr(hex(data), 73, 2) || substr(hex(data), 71, 2) || substr(hex(data), 69, 2) || substr(hex(data), 67, 2) || substr(hex(data), 65, 2))::UBIGINT END) // 10 AS BIGINT) - 11644473600000000) AS TIMESTAMPTZ) END END AS written
  FROM registry_values
  WHERE hive = 'SECURITY' AND error IS NULL AND key_path = 'Cache'
    AND value_name IN ('NL$1','NL$2','NL$3','NL$4','NL$5','NL$6','NL$7','NL$8','NL$9','NL$10')
)
SELECT * FROM c WHERE name_length > 0
