"""Reports: evidence, scores, localized summaries, and the report pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions import scoring
from runaudit.operators.quality import METRIC_KEYS, THRESHOLDS, failed_checks
from runaudit.schemas import EVIDENCE_ITEM

DEFAULT_ENDPOINT = "example-judge-model"
KNOWN_SCENARIOS = ["normal", "stale", "incomplete", "semantic_bug", "runtime_failure"]

# Report summaries by language and scenario key; "fallback" covers any other
# scenario label. The summary follows the scenario label, not the findings.
SUMMARIES = {
    ("en", "normal"): "No check of this run calls for action.",
    ("en", "stale"): "Freshness: the newest output row lags the run by more than a day.",
    ("en", "incomplete"): "Completeness: some input customers have no output row.",
    ("en", "semantic_bug"): "Policy: a rule on how LTV is calculated may be broken by the source code.",
    ("en", "runtime_failure"): "Execution: the run did not end in success, so its output cannot be relied on.",
    ("en", "fallback"): "See the listed checks; this scenario has no summary of its own.",
    ("ko", "normal"): "조치가 필요한 점검 항목이 없습니다.",
    ("ko", "stale"): "최신성: 가장 최근 출력 행이 실행일보다 하루 넘게 늦습니다.",
    ("ko", "incomplete"): "완전성: 출력 행이 없는 입력 고객이 있습니다.",
    ("ko", "semantic_bug"): "정책: 소스 코드가 LTV 계산 규칙을 어겼을 수 있습니다.",
    ("ko", "runtime_failure"): "실행: 성공으로 끝나지 않아 출력을 신뢰할 수 없습니다.",
    ("ko", "fallback"): "이 시나리오에는 별도 요약이 없으니 점검 목록을 확인하세요.",
}


def clamp_limit(limit: int) -> int:
    return max(1, min(100, int(limit)))


def _item(source: str, metric: str, value_text: Column | None = None, value_number: Column | None = None,
          threshold: Column | None = None, passed: Column | None = None, finding: Column | None = None) -> Column:
    def typed(c, t):
        return (c if c is not None else F.lit(None)).cast(t)
    return F.struct(F.lit(source).alias("source"), F.lit(metric).alias("metric"),
                    typed(value_text, "string").alias("value_text"),
                    typed(value_number, "double").alias("value_number"),
                    typed(threshold, "double").alias("threshold"),
                    typed(passed, "boolean").alias("passed"),
                    typed(finding, "string").alias("finding"))


def evidence_column(with_model_items: bool = True) -> Column:
    """Ordered evidence of a run row that carries the wide metrics.

    Expects ``result_state``, ``duration_ms``, the five metric columns with
    their ``_passed`` flags and, with model items, ``llm_status``,
    ``llm_error``, ``semantic_failed`` and ``semantic_finding``.
    """
    items = [_item("jobs_api", "result_state", value_text=F.col("result_state")),
             _item("jobs_api", "duration_ms", value_number=F.col("duration_ms"))]
    items += [_item("quality_metrics", k, value_number=F.col(k), threshold=F.lit(THRESHOLDS[k]),
                    passed=F.col(f"{k}_passed")) for k in METRIC_KEYS]
    if with_model_items:
        items.append(F.when(F.col("llm_status") == "FAILED",
                            _item("llm", "fallback", value_text=F.col("llm_error"))))
        items.append(F.when(F.col("semantic_failed"),
                            _item("semantic_policy", "semantic_policy_violations", value_number=F.lit(1.0),
                                  threshold=F.lit(0.0), passed=F.lit(False),
                                  finding=F.col("semantic_finding"))))
        return F.filter(F.array(*items), lambda x: x.isNotNull())
    return F.array(*items)


def run_evidence(facts: DataFrame) -> DataFrame:
    """Evidence list per run, from the joined run facts (see ``evidence_column``)."""
    return facts.select("source_run_id", evidence_column().alias("evidence")) \
        .withColumn("item_count", F.size("evidence"))


def run_metrics(quality_long: DataFrame, gate: DataFrame, measured_at: Column) -> DataFrame:
    """Stored metric rows: the five quality metrics plus a semantic violation row."""
    semantic = (gate.filter("semantic_failed")
                .select("source_run_id", F.lit("semantic_policy_violations").alias("metric_key"),
                        F.lit(1.0).alias("metric_value"), F.lit(0.0).alias("threshold_value"),
                        F.lit(False).alias("passed"), measured_at.alias("measured_at")))
    return quality_long.unionByName(semantic)


def summary_language(locale: Column) -> Column:
    """Reports are Korean unless the locale is exactly ``en``."""
    return F.when(F.coalesce(locale == "en", F.lit(False)), F.lit("en")).otherwise(F.lit("ko"))


def summary_key(scenario: Column) -> Column:
    return F.when(scenario.isin(*KNOWN_SCENARIOS), scenario).otherwise(F.lit("fallback"))


def summary_text(language: Column, key: Column) -> Column:
    """Message lookup in a literal map (no join)."""
    table = F.create_map(*[x for (lang, k), text in SUMMARIES.items()
                           for x in (F.lit(f"{lang}:{k}"), F.lit(text))])
    return F.element_at(table, F.concat(language, F.lit(":"), key))


def localize_reports(requests: DataFrame) -> DataFrame:
    lang = summary_language(F.col("report_locale"))
    key = summary_key(F.col("scenario"))
    return requests.select("source_run_id", lang.alias("summary_language"), key.alias("summary_key"),
                           summary_text(lang, key).alias("summary"))


def report_rows(facts: DataFrame, now: Column, endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """Assemble the stored report row of every run.

    ``facts`` has one row per run with the request fields, run result, wide
    metrics, model outcome, accepted diff and the policy columns.
    """
    failed = failed_checks(facts) + F.col("semantic_failed").cast("long")
    score = scoring.risk_score(failed, F.col("semantic_failed"), F.col("result_state") != "SUCCESS")
    lang = summary_language(F.col("report_locale"))
    return facts.select(
        F.sha2(F.concat(F.col("source_run_id").cast("string"), F.lit(":"), F.col("policy_hash")), 256)
        .alias("report_id"),
        "source_run_id", "source_job_id", "scenario", "report_locale",
        scoring.verdict(score).alias("verdict"), scoring.severity(score).alias("severity"),
        score.alias("score"),
        summary_text(lang, summary_key(F.col("scenario"))).alias("summary"),
        F.to_json(evidence_column()).alias("evidence_json"),
        F.coalesce("suggested_diff", F.lit("")).alias("suggested_diff"),
        "policy_version", "policy_hash", "policy_snapshot",
        F.lit(endpoint).alias("model_endpoint"), now.alias("created_at"),
    )


LIST_COLUMNS = ["report_id", "source_run_id", "source_job_id", "scenario", "report_locale", "verdict",
                "severity", "score", "summary", "policy_version", "policy_hash", "model_endpoint", "created_at"]


def latest_reports(reports: DataFrame, limit: int = 50) -> DataFrame:
    """Newest reports first, without evidence, diff or policy text."""
    return (reports.select(*LIST_COLUMNS)
            .orderBy(F.desc("created_at"), F.desc("source_run_id"))
            .limit(clamp_limit(limit)))


def filter_reports(reports: DataFrame, verdicts=("FAIL",), scenarios=None, severities=None,
                   limit: int = 50) -> DataFrame:
    cond = F.lit(True)
    if verdicts is not None:
        cond = cond & F.col("verdict").isin(*verdicts)
    if scenarios is not None:
        cond = cond & F.col("scenario").isin(*scenarios)
    if severities is not None:
        cond = cond & F.col("severity").isin(*severities)
    return latest_reports(reports.filter(F.coalesce(cond, F.lit(False))), limit)


def report_kpis(reports: DataFrame, limit: int = 50) -> DataFrame:
    """Headline figures over the latest ``limit`` reports, not the whole table."""
    latest = latest_reports(reports, limit)
    return latest.agg(
        F.count("*").alias("total_reports"),
        F.count_if(F.col("verdict") == "PASS").alias("pass_reports"),
        F.count_if(~F.col("verdict").eqNullSafe(F.lit("PASS"))).alias("attention_reports"),
        F.max_by("policy_version", F.struct("created_at", "source_run_id")).alias("newest_policy_version"))


def visible(evidence: Column) -> Column:
    """Evidence items users may see: model error items are hidden."""
    return F.filter(evidence, lambda x: ~x["source"].eqNullSafe(F.lit("llm")))


def report_detail(reports: DataFrame, metrics: DataFrame, evidence: DataFrame,
                  run_ids: DataFrame | None = None) -> DataFrame:
    """A report with its metrics sorted by key and its visible evidence."""
    rep = reports if run_ids is None else reports.join(run_ids.select("source_run_id"), "source_run_id",
                                                       "left_semi")
    m = metrics.groupBy("source_run_id").agg(F.sort_array(F.collect_list(
        F.struct("metric_key", "metric_value", "threshold_value", "passed"))).alias("metrics"))
    ev = evidence.select("source_run_id", visible(F.col("evidence")).alias("evidence"))
    return (rep.select("source_run_id", "verdict", "severity", "score", "suggested_diff", "policy_version",
                       "policy_hash")
            .join(m, "source_run_id", "left").join(ev, "source_run_id", "left"))


def visible_evidence(evidence: DataFrame) -> DataFrame:
    """One row per shown evidence item; ``pos`` is its place in the full list."""
    exploded = evidence.select("source_run_id", F.posexplode("evidence").alias("p", "item"))
    return (exploded.filter(~F.col("item.source").eqNullSafe(F.lit("llm")))
            .select("source_run_id", (F.col("p") + 1).alias("pos"),
                    *[F.col(f"item.{f.name}").alias(f.name) for f in EVIDENCE_ITEM.fields]))


def scenario_outcomes(reports: DataFrame) -> DataFrame:
    return reports.groupBy("scenario", "score").agg(
        F.count("*").alias("reports"),
        F.count_if(F.col("verdict") == "PASS").alias("pass_reports"),
        F.count_if(F.col("verdict") == "WARN").alias("warn_reports"),
        F.count_if(F.col("verdict") == "FAIL").alias("fail_reports"))


def weighted_score(facts: DataFrame) -> DataFrame:
    """Opt-in score: 100 x (weighted execution, data quality and semantic flags).

    ``facts`` carries the wide metrics, ``semantic_failed`` and the active
    policy's weights and severity bounds; the default score is unchanged.
    """
    execution = (F.col("result_state") != "SUCCESS").cast("double")
    data_quality = failed_checks(facts).cast("double") / len(METRIC_KEYS)
    semantics = F.col("semantic_failed").cast("double")
    out = facts.select("source_run_id", execution.alias("execution"), data_quality.alias("data_quality"),
                       semantics.alias("semantics"), "weight_execution", "weight_data_quality",
                       "weight_semantics", "bound_critical", "bound_high", "bound_medium")
    score = F.lit(100.0) * (F.col("weight_execution") * F.col("execution")
                            + F.col("weight_data_quality") * F.col("data_quality")
                            + F.col("weight_semantics") * F.col("semantics"))
    s = F.col("weighted_score")
    sev = (F.when(s >= F.col("bound_critical"), "CRITICAL").when(s >= F.col("bound_high"), "HIGH")
           .when(s >= F.col("bound_medium"), "MEDIUM").when(s > 0, "LOW").otherwise("NONE"))
    return (out.withColumn("weighted_score", score).withColumn("severity", sev)
            .select("source_run_id", "execution", "data_quality", "semantics", "weighted_score", "severity"))
