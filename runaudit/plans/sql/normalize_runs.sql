-- One typed row per run from repeated listings: each field from the latest listing in which it is
-- known, then times, duration, result and scenario derived from those values.
WITH known AS (
  SELECT run_id,
    arg_max(job_id, listed_at) FILTER (WHERE job_id IS NOT NULL) AS job_id,
    arg_max(start_ms, listed_at) FILTER (WHERE start_ms IS NOT NULL) AS start_ms,
    arg_max(end_ms, listed_at) FILTER (WHERE end_ms IS NOT NULL) AS end_ms,
    arg_max(life_cycle_state, listed_at) FILTER (WHERE life_cycle_state IS NOT NULL) AS life_cycle_state,
    arg_max(result_state, listed_at) FILTER (WHERE result_state IS NOT NULL) AS result_state,
    arg_max(parameters, listed_at) FILTER (WHERE parameters IS NOT NULL) AS parameters,
    min(listed_at) AS first_listed_at
  FROM raw_runs GROUP BY run_id
)
SELECT run_id, job_id,
  CASE WHEN start_ms IS NULL THEN NULL ELSE to_timestamp(start_ms / 1000.0) END AS start_time,
  to_timestamp(coalesce(end_ms, 0) / 1000.0) AS end_time,
  greatest(0, coalesce(end_ms, 0) - coalesce(start_ms, 0)) AS duration_ms,
  life_cycle_state, coalesce(result_state, 'UNKNOWN') AS result_state,
  CASE WHEN coalesce(len(list_filter(parameters, lambda p: p.name = 'scenario')), 0) > 0
       THEN list_filter(parameters, lambda p: p.name = 'scenario')[-1].value ELSE 'unknown' END AS scenario,
  first_listed_at
FROM known
