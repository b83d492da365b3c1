-- Expected artifact names with no file in the acquisition.
WITH acq AS (SELECT DISTINCT host, acquisition FROM artifacts),
exp(artifact, required) AS (VALUES ('Security', true), ('System', false), ('Application', false), ('SAM', false),
  ('SYSTEM', false), ('SECURITY', false), ('SOFTWARE', false)),
have AS (SELECT DISTINCT host, acquisition, regexp_extract(name, '^(.*?)(?:_(\d{8})_(\d{6}))?(\.[^.]*)?$', 1) AS artifact FROM artifacts)
SELECT acq.host, acq.acquisition, exp.artifact, exp.required
FROM acq, exp
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.host = acq.host AND h.acquisition = acq.acquisition AND h.artifact = exp.artifact)
