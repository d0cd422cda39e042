-- Running requests whose analyzer ended without success become FAILED.
WITH known AS (
  -- each field from the latest listing of the run in which it is known
  SELECT run_id,
    arg_max(job_id, listed_at) FILTER (WHERE job_id IS NOT NULL) AS job_id,
    arg_max(start_ms, listed_at) FILTER (WHERE start_ms IS NOT NULL) AS start_ms,
    arg_max(end_ms, listed_at) FILTER (WHERE end_ms IS NOT NULL) AS end_ms,
    arg_max(life_cycle_state, listed_at) FILTER (WHERE life_cycle_state IS NOT NULL) AS life_cycle_state,
    arg_max(result_state, listed_at) FILTER (WHERE result_state IS NOT NULL) AS result_state,
    arg_max(state_message, listed_at) FILTER (WHERE state_message IS NOT NULL) AS state_message,
    arg_max(setup_ms, listed_at) FILTER (WHERE setup_ms IS NOT NULL) AS setup_ms,
    arg_max(queue_ms, listed_at) FILTER (WHERE queue_ms IS NOT NULL) AS queue_ms,
    arg_max(execution_ms, listed_at) FILTER (WHERE execution_ms IS NOT NULL) AS execution_ms,
    arg_max(parameters, listed_at) FILTER (WHERE parameters IS NOT NULL) AS parameters,
    min(listed_at) AS first_listed_at
  FROM raw_runs GROUP BY run_id
),
runs AS (
  SELECT run_id, job_id,
    to_timestamp(coalesce(end_ms, 0) / 1000.0) AS end_time,
    greatest(0, coalesce(end_ms, 0) - coalesce(start_ms, 0)) AS duration_ms,
    life_cycle_state, coalesce(result_state, 'UNKNOWN') AS result_state, state_message,
    setup_ms, queue_ms, execution_ms,
    CASE WHEN coalesce(len(list_filter(parameters, lambda p: p.name = 'scenario')), 0) > 0
         THEN list_filter(parameters, lambda p: p.name = 'scenario')[-1].value ELSE 'unknown' END AS scenario,
    first_listed_at
  FROM known
),
j AS (
  SELECT q.*, r.run_id IS NOT NULL AND q.status = 'RUNNING' AND q.analyzer_run_id IS NOT NULL
         AND r.life_cycle_state IN ('TERMINATED', 'INTERNAL_ERROR', 'SKIPPED')
         AND r.result_state IS DISTINCT FROM 'SUCCESS' AS fails,
         r.state_message
  FROM analysis_requests q LEFT JOIN runs r ON r.run_id = q.analyzer_run_id
)
SELECT source_run_id, source_job_id, scenario, report_locale,
  CASE WHEN fails THEN 'FAILED' ELSE status END AS status, analyzer_run_id, requested_at,
  CASE WHEN fails THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE updated_at END AS updated_at,
  CASE WHEN fails THEN substring(CASE WHEN length(state_message) > 0 THEN state_message
                                      ELSE 'Analyzer terminated without a report' END, 1, 1000)
       ELSE error END AS error
FROM j
