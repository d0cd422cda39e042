-- Runs slower than their job's recent successes: modified z-score above 3.5.
WITH b AS (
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
ordered AS (
  SELECT *, CAST(count(*) FILTER (WHERE result_state = 'SUCCESS') OVER (PARTITION BY job_id ORDER BY end_time, run_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS prior
  FROM runs
),
succ AS (
  SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY end_time, run_id) AS rank,
    list(setup_ms) OVER w AS h_setup, list(queue_ms) OVER w AS h_queue,
    list(execution_ms) OVER w AS h_execution, list(duration_ms) OVER w AS h_total
  FROM runs WHERE result_state = 'SUCCESS'
  WINDOW w AS (PARTITION BY job_id ORDER BY end_time, run_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
j AS (
  SELECT o.run_id, o.job_id, d.dimension, d.value, coalesce(list_filter(d.h, lambda x: x IS NOT NULL), []) AS h
  FROM ordered o LEFT JOIN succ s ON s.job_id = o.job_id AND s.rank = o.prior,
  LATERAL (VALUES ('setup', o.setup_ms, s.h_setup), ('queue', o.queue_ms, s.h_queue),
                  ('execution', o.execution_ms, s.h_execution), ('total', o.duration_ms, s.h_total)) d(dimension, value, h)
),
m AS (SELECT *, list_aggregate(list_transform(h, lambda x: CAST(x AS DOUBLE)), 'median') AS med FROM j)
SELECT run_id, job_id, dimension, value, CAST(len(h) AS INTEGER) AS history,
  CASE WHEN len(h) >= 5 THEN med END AS median,
  CASE WHEN len(h) >= 5 THEN list_aggregate(list_transform(h, lambda x: abs(CAST(x AS DOUBLE) - med)), 'median') END AS mad
FROM m
),
z AS (SELECT *, CASE WHEN mad > 0 AND value IS NOT NULL THEN 0.6745 * (value - median) / mad END AS robust_z FROM b)
SELECT run_id, job_id, dimension, value, median, mad, robust_z FROM z WHERE robust_z > 3.5
