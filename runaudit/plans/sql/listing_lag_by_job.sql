-- How late each job's runs reach the listing (runs without an end time left out).
WITH r AS (
  SELECT run_id, arg_max(job_id, listed_at) FILTER (WHERE job_id IS NOT NULL) AS job_id,
         arg_max(end_ms, listed_at) FILTER (WHERE end_ms IS NOT NULL) AS end_ms,
         min(listed_at) AS first_listed_at, count(DISTINCT listed_at) AS listings
  FROM raw_runs GROUP BY run_id
),
l AS (SELECT *, CAST(floor((epoch_us(first_listed_at) - end_ms * 1000) / 1000000.0) AS BIGINT) AS lag_s
      FROM r WHERE end_ms IS NOT NULL)
SELECT job_id, count(*) AS runs, max(lag_s) AS max_lag_s, count(*) FILTER (WHERE lag_s > 3600) AS late_runs,
  count(*) FILTER (WHERE listings > 1) AS relisted_runs
FROM l GROUP BY job_id
