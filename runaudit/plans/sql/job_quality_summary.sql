-- Per job: audited runs by verdict, failed runs, mean score, worst severity.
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
outp AS (
  SELECT source_run_id, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_keys,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
         count(*) FILTER (WHERE ltv < 0 AND NOT isnan(ltv)) AS negative_values, max(as_of_date) AS latest_date
  FROM customer_ltv GROUP BY source_run_id
),
expk AS (
  SELECT source_run_id, count(DISTINCT customer_id) AS expected_keys FROM customer_events GROUP BY source_run_id
),
profile AS (
  SELECT a.source_run_id, coalesce(o.row_count, 0) AS row_count, coalesce(o.distinct_keys, 0) AS distinct_keys,
         coalesce(o.null_keys, 0) AS null_keys,
         coalesce(o.row_count, 0) - coalesce(o.distinct_keys, 0) AS duplicate_keys,
         coalesce(o.negative_values, 0) AS negative_values, o.latest_date,
         coalesce(e.expected_keys, 0) AS expected_keys
  FROM audited a LEFT JOIN outp o USING (source_run_id) LEFT JOIN expk e USING (source_run_id)
),
vals AS (
  SELECT a.source_run_id, a.result_state, a.job_id, a.end_time,
    CASE WHEN a.result_state = 'SUCCESS' THEN p.distinct_keys / greatest(p.expected_keys, 1) ELSE 0.0 END AS completeness,
    CASE WHEN a.result_state <> 'SUCCESS' OR p.latest_date IS NULL THEN 999.0
         ELSE CAST(date_diff('day', p.latest_date, CAST(a.end_time AS DATE)) AS DOUBLE) END AS freshness_days,
    CASE WHEN a.result_state = 'SUCCESS' THEN CAST(p.null_keys AS DOUBLE) ELSE 0.0 END AS nulls,
    CASE WHEN a.result_state = 'SUCCESS' THEN CAST(p.duplicate_keys AS DOUBLE) ELSE 0.0 END AS dups,
    CASE WHEN a.result_state = 'SUCCESS' THEN CAST(p.negative_values AS DOUBLE) ELSE 0.0 END AS negs
  FROM audited a JOIN profile p USING (source_run_id)
),
metrics AS (
  SELECT source_run_id, 'completeness' AS metric_key, completeness AS metric_value, 0.99::DOUBLE AS threshold_value,
         completeness >= 0.99 AS passed FROM vals
  UNION ALL SELECT source_run_id, 'freshness_days', freshness_days, 1.0::DOUBLE, freshness_days <= 1 FROM vals
  UNION ALL SELECT source_run_id, 'customer_id_nulls', nulls, 0.0::DOUBLE, nulls = 0 FROM vals
  UNION ALL SELECT source_run_id, 'customer_id_duplicates', dups, 0.0::DOUBLE, dups = 0 FROM vals
  UNION ALL SELECT source_run_id, 'negative_ltv', negs, 0.0::DOUBLE, negs = 0 FROM vals
),
scores AS (
  SELECT v.source_run_id, v.result_state, v.job_id, v.end_time, f.failed_checks,
    CAST(least(100.0, 15.0 * f.failed_checks + CASE WHEN v.result_state <> 'SUCCESS' THEN 25.0 ELSE 0.0 END) AS DOUBLE) AS score
  FROM vals v JOIN (SELECT source_run_id, count(*) FILTER (WHERE NOT passed) AS failed_checks
                    FROM metrics GROUP BY source_run_id) f USING (source_run_id)
),
s2 AS (SELECT *, CASE WHEN score >= 80 THEN 'CRITICAL' WHEN score >= 60 THEN 'HIGH' WHEN score >= 30 THEN 'MEDIUM'
       WHEN score > 0 THEN 'LOW' ELSE 'NONE' END AS severity, CASE WHEN score >= 30 THEN 'FAIL' WHEN score > 0 THEN 'WARN' ELSE 'PASS' END AS verdict FROM scores)
SELECT job_id, count(*) AS audited_runs,
  count(*) FILTER (WHERE verdict = 'PASS') AS pass_runs, count(*) FILTER (WHERE verdict = 'WARN') AS warn_runs,
  count(*) FILTER (WHERE verdict = 'FAIL') AS fail_runs,
  count(*) FILTER (WHERE result_state <> 'SUCCESS') AS failed_runs, avg(score) AS mean_score,
  ['NONE','LOW','MEDIUM','HIGH','CRITICAL'][max(list_position(['NONE','LOW','MEDIUM','HIGH','CRITICAL'], severity))]
    AS worst_severity,
  max(end_time) AS last_end_time
FROM s2 GROUP BY job_id
