-- One row per job and run: hourly periods first, the latest listing that knows a field where they lag.
WITH timeline AS (
  SELECT job_id, run_id, min(period_start) AS first_start, max(period_end) AS last_end,
         count(DISTINCT period_start) AS periods,
         arg_max(result_state, period_end) FILTER (WHERE result_state IS NOT NULL) AS closed
  FROM run_periods GROUP BY ALL
), listed AS (
  SELECT job_id, run_id, arg_max(start_ms, listed_at) FILTER (WHERE start_ms IS NOT NULL) AS start_ms,
         arg_max(end_ms, listed_at) FILTER (WHERE end_ms IS NOT NULL) AS end_ms,
         coalesce(arg_max(result_state, listed_at) FILTER (WHERE result_state IS NOT NULL), 'UNKNOWN') AS state
  FROM raw_runs GROUP BY ALL
)
SELECT coalesce(t.job_id, l.job_id) AS job_id, coalesce(t.run_id, l.run_id) AS run_id,
       coalesce(first_start, make_timestamptz(start_ms * 1000)) AS start_time,
       CASE WHEN closed IS NOT NULL THEN last_end
            WHEN l.state IS NOT NULL THEN coalesce(make_timestamptz(end_ms * 1000), last_end) END AS end_time,
       coalesce(closed, l.state) AS result_state, coalesce(periods, 0) AS periods,
       closed IS NULL AND l.state IS NOT NULL AS filled
FROM timeline t FULL JOIN listed l
  ON t.run_id IS NOT DISTINCT FROM l.run_id AND t.job_id IS NOT DISTINCT FROM l.job_id
