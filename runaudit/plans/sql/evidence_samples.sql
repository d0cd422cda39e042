-- Up to 20 reproducibly chosen output rows per audited run.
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
audited AS (
  SELECT q.source_run_id, q.source_job_id, q.scenario, q.report_locale, r.job_id, r.result_state, r.end_time,
         r.duration_ms
  FROM analysis_requests q JOIN runs r ON r.run_id = q.source_run_id
),
ranked AS (
  SELECT l.source_run_id,
    row_number() OVER (PARTITION BY l.source_run_id
      ORDER BY sha256(coalesce(CAST(l.customer_id AS VARCHAR), '')), l.customer_id NULLS FIRST, l.ltv NULLS FIRST,
               l.as_of_date NULLS FIRST) AS sample_rank,
    l.customer_id, l.ltv, l.as_of_date
  FROM customer_ltv l WHERE l.source_run_id IN (SELECT source_run_id FROM audited)
)
SELECT source_run_id, CAST(sample_rank AS INTEGER) AS sample_rank, customer_id, ltv, as_of_date
FROM ranked WHERE sample_rank <= 20
