-- The policy each watched job runs under, falling back to the active version 1.1.0.
WITH n AS (
  SELECT modified_at, replace(replace(policy_text, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS snap
  FROM policy_files
),
v AS (
  SELECT nullif(regexp_extract(snap, '(?m)^version:[ \t]*"?([^"\n]*?)"?[ \t]*$', 1), '') AS version,
    sha256(snap) AS hash, modified_at FROM n
),
canon AS (
  SELECT version, hash FROM (
    SELECT *, row_number() OVER (PARTITION BY version ORDER BY modified_at DESC, hash DESC) AS rn
    FROM v WHERE version IS NOT NULL) WHERE rn = 1
)
SELECT w.job_id, w.policy_version AS requested_version,
  CASE WHEN c.version IS NOT NULL THEN c.version ELSE '1.1.0' END AS policy_version,
  CASE WHEN c.version IS NOT NULL THEN c.hash ELSE (SELECT hash FROM canon WHERE version = '1.1.0') END AS policy_hash,
  c.version IS NULL AS fallback
FROM watched_jobs w LEFT JOIN canon c ON c.version = w.policy_version
