-- Whether a semantic policy failure counts for each audited run.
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
own AS (SELECT * FROM run_tasks WHERE run_id IS NOT NULL),
snap AS (
  SELECT a.source_run_id FROM audited a JOIN own o ON o.run_id = a.source_run_id WHERE o.source_path IS NOT NULL
  UNION
  SELECT a.source_run_id FROM audited a JOIN run_tasks t ON t.run_id IS NULL AND t.job_id = a.job_id
  WHERE a.source_run_id NOT IN (SELECT run_id FROM own) AND t.source_path IS NOT NULL
),
latest AS (
  SELECT * FROM (
    SELECT m.*, row_number() OVER (PARTITION BY source_run_id ORDER BY replied_at DESC, prompt_hash DESC) AS rn
    FROM model_replies m) WHERE rn = 1
),
parsed AS (
  SELECT source_run_id, error IS NOT NULL AS call_failed,
    CASE WHEN strpos(reply, '<SEMANTIC_VERDICT>') > 0
              AND strpos(reply, '<SEMANTIC_VERDICT>') < strpos(reply, '</SEMANTIC_VERDICT>')
         THEN upper(regexp_replace(substr(reply, strpos(reply, '<SEMANTIC_VERDICT>') + 18,
                    strpos(reply, '</SEMANTIC_VERDICT>') - strpos(reply, '<SEMANTIC_VERDICT>') - 18),
                    '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'))
         ELSE 'UNKNOWN' END AS verdict
  FROM latest
),
g AS (
  SELECT a.source_run_id, a.result_state,
    CASE WHEN p.source_run_id IS NULL OR p.call_failed THEN 'UNKNOWN' ELSE p.verdict END AS semantic_verdict,
    a.source_run_id IN (SELECT source_run_id FROM snap) AS has_snapshot
  FROM audited a LEFT JOIN parsed p USING (source_run_id)
)
SELECT source_run_id, semantic_verdict, has_snapshot,
  result_state = 'SUCCESS' AND semantic_verdict = 'FAIL' AND has_snapshot AS semantic_failed
FROM g
