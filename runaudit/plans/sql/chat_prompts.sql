-- Each open chat question validated, with answer language, history size and the run's report verdict and score.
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
gate AS (
  SELECT a.source_run_id,
    a.result_state = 'SUCCESS' AND coalesce(NOT p.call_failed AND p.verdict = 'FAIL', false)
      AND a.source_run_id IN (SELECT source_run_id FROM snap) AS semantic_failed
  FROM audited a LEFT JOIN parsed p USING (source_run_id)
),
pol AS (
  SELECT hash FROM (
    SELECT sha256(replace(replace(policy_text, chr(13) || chr(10), chr(10)), chr(13), chr(10))) AS hash,
      regexp_extract(replace(replace(policy_text, chr(13) || chr(10), chr(10)), chr(13), chr(10)),
                     '(?m)^version:[ \t]*"?([^"\n]*?)"?[ \t]*$', 1) AS version, modified_at
    FROM policy_files) WHERE version = '1.1.0' ORDER BY modified_at DESC, hash DESC LIMIT 1
),
rep AS (
  SELECT a.source_run_id, a.source_job_id, a.scenario, a.report_locale,
    CAST(least(100.0, 15.0 * (s.failed_checks + CASE WHEN g.semantic_failed THEN 1 ELSE 0 END)
                      + CASE WHEN g.semantic_failed THEN 35.0 ELSE 0.0 END
                      + CASE WHEN a.result_state <> 'SUCCESS' THEN 25.0 ELSE 0.0 END) AS DOUBLE) AS score,
    CASE WHEN a.report_locale = 'en' THEN 'en' ELSE 'ko' END || ':' ||
      CASE WHEN a.scenario IN ('normal', 'stale', 'incomplete', 'semantic_bug', 'runtime_failure')
           THEN a.scenario ELSE 'fallback' END AS summary_key
  FROM audited a JOIN scores s USING (source_run_id) JOIN gate g USING (source_run_id)
),
reports AS (
  SELECT sha256(CAST(r.source_run_id AS VARCHAR) || ':' || p.hash) AS report_id, r.source_run_id,
    r.source_job_id, r.scenario, r.report_locale,
    CASE WHEN score >= 30 THEN 'FAIL' WHEN score > 0 THEN 'WARN' ELSE 'PASS' END AS verdict,
    CASE WHEN score >= 80 THEN 'CRITICAL' WHEN score >= 60 THEN 'HIGH' WHEN score >= 30 THEN 'MEDIUM'
         WHEN score > 0 THEN 'LOW' ELSE 'NONE' END AS severity,
    r.score,
    CASE r.summary_key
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
    END AS summary,
    '1.1.0' AS policy_version, p.hash AS policy_hash, 'example-judge-model' AS model_endpoint,
    TIMESTAMPTZ '2027-01-01 00:00:00+00' AS created_at
  FROM rep r, pol p
),
t AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_turns),
q AS (SELECT conv_id, max(turn) AS qt FROM t GROUP BY conv_id),
open AS (SELECT t.* FROM q JOIN t ON t.conv_id = q.conv_id AND t.turn = q.qt WHERE t.role = 'user'),
prior AS (
  SELECT t.conv_id, t.role, row_number() OVER (PARTITION BY t.conv_id ORDER BY t.turn DESC) AS rn
  FROM t JOIN open o ON o.conv_id = t.conv_id AND t.turn < o.turn
),
hist AS (SELECT conv_id, count(*) AS n FROM prior WHERE rn <= 6 AND role IN ('user', 'assistant') GROUP BY conv_id),
qs AS (SELECT *, regexp_replace(coalesce(content, ''), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS question FROM open)
SELECT qs.conv_id, qs.source_run_id, qs.question,
  CASE WHEN qs.question = '' THEN 'empty' WHEN length(qs.question) > 2000 THEN 'too_long'
       WHEN r.source_run_id IS NULL THEN 'no_report' END AS reject_reason,
  CASE WHEN qs.locale = 'ko' THEN 'Korean' ELSE 'English' END AS answer_language,
  CAST(coalesce(h.n, 0) AS INTEGER) AS history_turns, r.verdict AS report_verdict, r.score AS report_score
FROM qs LEFT JOIN hist h USING (conv_id) LEFT JOIN reports r ON r.source_run_id = qs.source_run_id
