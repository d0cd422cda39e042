-- Registry headline counts.
SELECT count(*) AS watched_jobs, count(*) FILTER (WHERE coalesce(enabled, false)) AS active_jobs,
  count(*) FILTER (WHERE NOT coalesce(enabled, false)) AS paused_jobs,
  count(*) FILTER (WHERE job_id NOT IN (SELECT job_id FROM jobs)) AS inaccessible_jobs
FROM watched_jobs
