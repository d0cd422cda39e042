-- Summary language and key of each audited run's report.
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
keyed AS (
SELECT source_run_id, CASE WHEN report_locale = 'en' THEN 'en' ELSE 'ko' END AS summary_language,
  CASE WHEN scenario IN ('normal', 'stale', 'incomplete', 'semantic_bug', 'runtime_failure') THEN scenario
       ELSE 'fallback' END AS summary_key
FROM audited
)
SELECT source_run_id, summary_language, summary_key,
  CASE summary_language || ':' || summary_key
       WHEN 'en:normal' THEN 'No check of this run calls for action.'
       WHEN 'en:stale' THEN 'Freshness: the newest output row lags the run by more than a day.'
       WHEN 'en:incomplete' THEN 'Completeness: some input customers have no output row.'
       WHEN 'en:semantic_bug' THEN 'Policy: a rule on how LTV is calculated may be broken by the source code.'
       WHEN 'en:runtime_failure' THEN 'Execution: the run did not end in success, so its output cannot be relied on.'
       WHEN 'en:fallback' THEN 'See the listed checks; this scenario has no summary of its own.'
       WHEN 'ko:normal' THEN '조치가 필요한 점검 항목이 없습니다.'
       WHEN 'ko:stale' THEN '최신성: 가장 최근 출력 행이 실행일보다 하루 넘게 늦습니다.'
       WHEN 'ko:incomplete' THEN '완전성: 출력 행이 없는 입력 고객이 있습니다.'
       WHEN 'ko:semantic_bug' THEN '정책: 소스 코드가 LTV 계산 규칙을 어겼을 수 있습니다.'
       WHEN 'ko:runtime_failure' THEN '실행: 성공으로 끝나지 않아 출력을 신뢰할 수 없습니다.'
       WHEN 'ko:fallback' THEN '이 시나리오에는 별도 요약이 없으니 점검 목록을 확인하세요.'
  END AS summary
FROM keyed
