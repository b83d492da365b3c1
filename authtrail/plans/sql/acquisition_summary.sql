-- Files and bytes per host and kind with subtotals and a grand total, sizes in base 1024.
WITH r AS (
  SELECT host, kind, count(*) AS files, sum(length) AS bytes FROM artifacts WHERE kind IS NOT NULL
  GROUP BY ROLLUP (host, kind)
), u AS (
  SELECT *, CASE WHEN bytes >= 1099511627776 THEN 4 WHEN bytes >= 1073741824 THEN 3 WHEN bytes >= 1048576 THEN 2
                 WHEN bytes >= 1024 THEN 1 ELSE 0 END AS p FROM r
)
SELECT host, kind, CAST(files AS BIGINT) AS files, CAST(bytes AS BIGINT) AS bytes,
       printf('%.2f', round_even(CAST(bytes AS DECIMAL(38, 10)) / CAST(pow(1024, p) AS DECIMAL(38, 0)), 2))
         || ' ' || ['B', 'KB', 'MB', 'GB', 'TB'][p + 1] AS size_text
FROM u
