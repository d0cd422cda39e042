-- Poll by poll (rows with equal listed_at), each run of an active job is tested once, at its first
-- poll, against its job's cursor: the greatest (end_time, run_id) among runs of earlier polls.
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
active AS (SELECT job_id FROM watched_jobs WHERE coalesce(enabled, false) AND status = 'ACTIVE'),
tested AS (SELECT r.* FROM runs r WHERE r.job_id IN (SELECT job_id FROM active)),
polls AS (
  SELECT job_id, first_listed_at AS listed_at, max({'end_time': end_time, 'run_id': run_id}) AS poll_max
  FROM tested GROUP BY job_id, first_listed_at
),
cur AS (
  SELECT job_id, listed_at,
    coalesce(max(poll_max) OVER (PARTITION BY job_id ORDER BY listed_at
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             {'end_time': TIMESTAMPTZ '1970-01-01 00:00:00+00', 'run_id': 0::BIGINT}) AS c
  FROM polls
),
judged AS (
  SELECT t.*, c.c, {'end_time': t.end_time, 'run_id': t.run_id} > c.c AS above
  FROM tested t JOIN cur c ON c.job_id = t.job_id AND c.listed_at = t.first_listed_at
)
SELECT run_id, job_id, end_time, first_listed_at AS listed_at, c.end_time AS cursor_end_time,
  c.run_id AS cursor_run_id
FROM judged WHERE NOT above AND run_id NOT IN (SELECT source_run_id FROM analysis_requests)
