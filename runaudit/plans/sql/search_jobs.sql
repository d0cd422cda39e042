-- Visible jobs whose display name or id contains 'ltv', marking watched ones.
WITH j AS (
  SELECT job_id, CASE WHEN job_name IS NULL OR job_name = '' THEN 'Job ' || job_id ELSE job_name END AS name FROM jobs
)
SELECT job_id, name AS job_name, true AS permission_ready,
  job_id IN (SELECT job_id FROM watched_jobs) AS registered
FROM j WHERE contains(lower(name), 'ltv') OR contains(CAST(job_id AS VARCHAR), 'ltv')
ORDER BY job_id LIMIT 40
