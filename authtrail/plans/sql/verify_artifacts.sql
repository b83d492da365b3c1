-- Manifest rows checked against arrived files by length and digest.
WITH v AS (
  SELECT m.host, m.acquisition, m.name, m.length AS expected_length, a.length AS actual_length,
         CASE WHEN a.name IS NULL THEN 'missing'
              WHEN a.length <> m.length OR (m.sha256 IS NOT NULL AND lower(m.sha256) <> a.digest) THEN 'mismatch'
              ELSE 'ok' END AS status
  FROM (SELECT DISTINCT host, acquisition, name, length, sha256 FROM manifest) m
  LEFT JOIN (SELECT DISTINCT host, acquisition, name, length, sha256(content) AS digest FROM artifacts) a
    ON m.host = a.host AND m.acquisition = a.acquisition AND m.name = a.name
)
SELECT DISTINCT * FROM v
