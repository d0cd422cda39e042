-- Each active job's cursor after a tick.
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
active AS (
  SELECT job_id FROM watched_jobs WHERE coalesce(enabled, false) AND status = 'ACTIVE'
),
best AS (
  SELECT a.job_id,
    coalesce(max({'end_time': r.end_time, 'run_id': r.run_id}) FILTER (WHERE r.first_listed_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00'),
             {'end_time': TIMESTAMPTZ '1970-01-01 00:00:00+00', 'run_id': 0::BIGINT}) AS c
  FROM (SELECT DISTINCT job_id FROM active) a LEFT JOIN runs r USING (job_id) GROUP BY a.job_id
)
SELECT job_id, c.end_time AS last_end_time, c.run_id AS last_run_id,
  TIMESTAMPTZ '2027-01-01 00:00:00+00' AS last_checked_at, 'OK' AS status FROM best
