"""Output quality of the audited lifetime-value (LTV) job.

The LTV job writes one row per run and customer. The audit measures each
run's output in one pass (rows, distinct, NULL and duplicate keys, negative
values, latest date), compares it with the run's input, and turns the result
into five metrics with thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runaudit.functions import scoring
from runaudit.operators.common import spread

# Thresholds of the shipped policy: minimum completeness ratio and maximum
# freshness in days; the three count checks allow 0.
MIN_COMPLETENESS = 0.99
MAX_FRESHNESS_DAYS = 1.0
NO_DATE_FRESHNESS = 999.0
METRIC_KEYS = ["completeness", "freshness_days", "customer_id_nulls", "customer_id_duplicates",
               "negative_ltv"]


def cents(amount: Column) -> Column:
    """Money as integer cents, so sums are exact (amounts carry two decimals)."""
    return F.round(amount * 100).cast("long")


def build_customer_ltv(events: DataFrame, runs: DataFrame, absolute: bool = False) -> DataFrame:
    """Per run and customer: summed amount and latest event date.

    ``absolute=True`` is the sign-dropping variant that the policy forbids; it
    exists so the audit can be tested against a known-bad job. The map-side
    partial aggregate collapses a hot customer within each task before the
    shuffle.
    """
    amount = cents(F.col("amount"))
    if absolute:
        amount = F.abs(amount)
    per_customer = events.groupBy("source_run_id", "customer_id").agg(
        F.sum(amount).alias("ltv_cents"), F.max("event_date").alias("as_of_date"))
    scenarios = runs.select(F.col("run_id").alias("source_run_id"), "scenario")
    return (per_customer.join(scenarios, "source_run_id", "left")
            .select("customer_id", (F.col("ltv_cents") / 100.0).alias("ltv"), "as_of_date",
                    F.coalesce("scenario", F.lit("unknown")).alias("scenario"), "source_run_id"))


def expected_keys(events: DataFrame) -> DataFrame:
    """Distinct non-NULL input customers per run (the completeness denominator)."""
    keys = spread(events.select("source_run_id", "customer_id"), "source_run_id", "customer_id")
    return keys.groupBy("source_run_id").agg(F.count_distinct("customer_id").alias("expected_keys"))


def output_profile(audited: DataFrame, ltv: DataFrame, events: DataFrame) -> DataFrame:
    """One pass over each audited run's output, left-joined from the runs.

    ``audited`` has one row per run (``source_run_id``). Outputs and inputs
    are aggregated per run before any join, so the joins carry one row per
    run. Rows are dealt by run and customer: each task holds its share of the
    distinct customers, also of a run with a huge output. A run with no
    output still gets a row: zeros and a NULL latest date.
    """
    run_ids = audited.select("source_run_id")
    out = spread(ltv.select("source_run_id", "customer_id", "ltv", "as_of_date"), "source_run_id", "customer_id") \
        .groupBy("source_run_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("customer_id").alias("distinct_keys"),
        F.count_if(F.col("customer_id").isNull()).alias("null_keys"),
        F.count_if(F.col("ltv") < 0).alias("negative_values"),
        F.max("as_of_date").alias("latest_date"))
    exp = expected_keys(events)
    zero = F.lit(0).cast("long")
    return (run_ids.join(out, "source_run_id", "left").join(exp, "source_run_id", "left")
            .select("source_run_id",
                    F.coalesce("row_count", zero).alias("row_count"),
                    F.coalesce("distinct_keys", zero).alias("distinct_keys"),
                    F.coalesce("null_keys", zero).alias("null_keys"),
                    (F.coalesce("row_count", zero) - F.coalesce("distinct_keys", zero)).alias("duplicate_keys"),
                    F.coalesce("negative_values", zero).alias("negative_values"),
                    "latest_date",
                    F.coalesce("expected_keys", zero).alias("expected_keys")))


def quality_wide(audited: DataFrame, profile: DataFrame) -> DataFrame:
    """The five metric values and pass flags per run, one row per run.

    ``audited`` carries ``source_run_id``, ``result_state`` and ``end_time``.
    A run that did not succeed has its output ignored: 0, 999, 0, 0, 0.
    Completeness divides by ``max(expected, 1)`` and may exceed 1; freshness
    is measured on the UTC day the run ended and is negative for future dates.
    """
    ok = F.col("result_state") == "SUCCESS"
    fresh = F.when(F.col("latest_date").isNull(), NO_DATE_FRESHNESS).otherwise(
        F.datediff(F.to_date("end_time"), F.col("latest_date")).cast("double"))
    values = {
        "completeness": F.when(ok, F.col("distinct_keys") / F.greatest(F.col("expected_keys"), F.lit(1)))
        .otherwise(0.0),
        "freshness_days": F.when(ok, fresh).otherwise(NO_DATE_FRESHNESS),
        "customer_id_nulls": F.when(ok, F.col("null_keys").cast("double")).otherwise(0.0),
        "customer_id_duplicates": F.when(ok, F.col("duplicate_keys").cast("double")).otherwise(0.0),
        "negative_ltv": F.when(ok, F.col("negative_values").cast("double")).otherwise(0.0),
    }
    base = audited.select("source_run_id", "result_state", "end_time").join(profile, "source_run_id")
    base = base.select("source_run_id", "result_state", *[v.alias(k) for k, v in values.items()])
    return base.select(
        "*",
        (F.col("completeness") >= MIN_COMPLETENESS).alias("completeness_passed"),
        (F.col("freshness_days") <= MAX_FRESHNESS_DAYS).alias("freshness_days_passed"),
        (F.col("customer_id_nulls") == 0).alias("customer_id_nulls_passed"),
        (F.col("customer_id_duplicates") == 0).alias("customer_id_duplicates_passed"),
        (F.col("negative_ltv") == 0).alias("negative_ltv_passed"),
    )


THRESHOLDS = {"completeness": MIN_COMPLETENESS, "freshness_days": MAX_FRESHNESS_DAYS,
              "customer_id_nulls": 0.0, "customer_id_duplicates": 0.0, "negative_ltv": 0.0}


def metric_structs() -> list[Column]:
    """The five metrics of a wide row as (key, value, threshold, passed) structs, in order."""
    return [F.struct(F.lit(k).alias("metric_key"), F.col(k).alias("metric_value"),
                     F.lit(THRESHOLDS[k]).alias("threshold_value"), F.col(f"{k}_passed").alias("passed"))
            for k in METRIC_KEYS]


def quality_metrics(wide: DataFrame, measured_at: Column) -> DataFrame:
    """Five metric rows per run, as stored."""
    return wide.select("source_run_id", F.inline(F.array(*metric_structs()))) \
        .withColumn("measured_at", measured_at)


def failed_checks(wide: DataFrame) -> Column:
    return sum((~F.col(f"{k}_passed")).cast("long") for k in METRIC_KEYS)


def quality_scores(wide: DataFrame) -> DataFrame:
    """Score, severity and verdict from execution and output quality alone."""
    scored = wide.select("source_run_id", "result_state", failed_checks(wide).alias("failed_checks"))
    score = scoring.risk_score(F.col("failed_checks"), F.lit(False), F.col("result_state") != "SUCCESS")
    return (scored.withColumn("score", score)
            .withColumn("severity", scoring.severity(F.col("score")))
            .withColumn("verdict", scoring.verdict(F.col("score"))))


def final_scores(facts: DataFrame) -> DataFrame:
    """Score, severity and verdict of each run as its report has them; ``facts`` adds ``semantic_failed`` to the wide metrics."""
    failed = failed_checks(facts) + F.col("semantic_failed").cast("long")
    score = scoring.risk_score(failed, F.col("semantic_failed"), F.col("result_state") != "SUCCESS")
    return facts.select("source_run_id", score.alias("score"), scoring.severity(score).alias("severity"), scoring.verdict(score).alias("verdict"))


def job_quality_summary(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Per job: audited runs by verdict, failed runs, mean score, worst severity."""
    joined = scores.join(runs.select(F.col("run_id").alias("source_run_id"), "job_id", "end_time"),
                         "source_run_id")
    worst = F.max(scoring.severity_rank(F.col("severity")))
    levels = F.array(*[F.lit(s) for s in scoring.SEVERITY_ORDER])
    return (joined.groupBy("job_id").agg(
        F.count("*").alias("audited_runs"),
        F.count_if(F.col("verdict") == "PASS").alias("pass_runs"),
        F.count_if(F.col("verdict") == "WARN").alias("warn_runs"),
        F.count_if(F.col("verdict") == "FAIL").alias("fail_runs"),
        F.count_if(F.col("result_state") != "SUCCESS").alias("failed_runs"),
        F.avg("score").alias("mean_score"),
        worst.alias("worst_rank"),
        F.max("end_time").alias("last_end_time"))
        .withColumn("worst_severity", F.element_at(levels, (F.col("worst_rank") + 1).cast("int")))
        .select("job_id", "audited_runs", "pass_runs", "warn_runs", "fail_runs", "failed_runs",
                "mean_score", "worst_severity", "last_end_time"))


def key_count_consistency(events: DataFrame, ltv: DataFrame) -> DataFrame:
    """Input and output customer sets per run, by count and by set.

    Both sides are reduced to distinct (run, customer) pairs and merged with
    one union and one grouping instead of a full outer join.
    """
    side = lambda df, is_input: df.select("source_run_id", "customer_id",
                                          F.lit(is_input).alias("in_input"),
                                          F.lit(not is_input).alias("in_output"))
    pairs = (side(events, True).unionByName(side(ltv, False))
             .groupBy("source_run_id", "customer_id")
             .agg(F.max("in_input").alias("in_input"), F.max("in_output").alias("in_output")))
    key = F.col("customer_id").isNotNull()
    return (pairs.groupBy("source_run_id").agg(
        F.count_if(key & F.col("in_input")).alias("input_keys"),
        F.count_if(key & F.col("in_output")).alias("output_keys"),
        F.count_if(key & F.col("in_input") & ~F.col("in_output")).alias("missing_keys"),
        F.count_if(key & F.col("in_output") & ~F.col("in_input")).alias("extra_keys"))
        .withColumn("consistent", (F.col("missing_keys") == 0) & (F.col("extra_keys") == 0)))


def reconcile_ltv(events: DataFrame, ltv: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Customers whose written LTV differs from the net revenue of the run's input."""
    expected = (events.filter(F.col("customer_id").isNotNull())
                .groupBy("source_run_id", "customer_id")
                .agg((F.sum(cents(F.col("amount"))) / 100.0).alias("expected_ltv"))
                .withColumn("has_input", F.lit(True)))
    written = (ltv.filter(F.col("customer_id").isNotNull())
               .groupBy("source_run_id", "customer_id")
               .agg(F.sum("ltv").alias("written_ltv"))
               .withColumn("has_output", F.lit(True)))
    both = expected.join(written, ["source_run_id", "customer_id"], "full")
    e, w = F.col("expected_ltv"), F.col("written_ltv")
    has_in, has_out = F.coalesce("has_input", F.lit(False)), F.coalesce("has_output", F.lit(False))
    nan = F.coalesce(F.isnan(e), F.lit(False)) | F.coalesce(F.isnan(w), F.lit(False))
    differs = (e.isNull() != w.isNull()) | nan | F.coalesce(F.abs(w - e) > tolerance, F.lit(False))
    status = (F.when(~has_out, "missing_output").when(~has_in, "extra_output").otherwise("value_mismatch"))
    return (both.filter(~has_in | ~has_out | differs)
            .select("source_run_id", "customer_id", "expected_ltv", "written_ltv",
                    (w - e).alias("difference"), status.alias("status")))


def judge_accuracy(events: DataFrame, ltv: DataFrame, gate: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """The model's verdict on each successful run beside what its written LTV shows.

    A customer's LTV has a sign error when it equals the sum of absolute input
    amounts but not the net sum: the run counted refunds as revenue. Runs without
    a customer in both input and output are left out, as nothing can be compared.
    """
    judged = gate.filter(F.col("result_state") == "SUCCESS").select("source_run_id", "semantic_verdict")
    keys = ["source_run_id", "customer_id"]
    known = F.col("customer_id").isNotNull()
    expected = events.filter(known).groupBy(*keys).agg(
        (F.sum(cents(F.col("amount"))) / 100.0).alias("net"), (F.sum(cents(F.abs("amount"))) / 100.0).alias("gross"))
    written = ltv.filter(known).groupBy(*keys).agg(F.sum("ltv").alias("written"))

    def equals(column: str):
        return F.coalesce(F.abs(F.col("written") - F.col(column)) <= tolerance, F.lit(False))

    # NaN sorts above every number in Spark, so it equals neither sum
    per_run = expected.join(written, keys).groupBy("source_run_id").agg(
        F.count("*").alias("compared_customers"), F.count_if(equals("gross") & ~equals("net")).alias("sign_errors"))
    wrong, verdict = F.col("sign_errors") > 0, F.col("semantic_verdict")
    outcome = (F.when(verdict == "FAIL", F.when(wrong, "confirmed").otherwise("false_alarm"))
               .when(verdict == "PASS", F.when(wrong, "missed").otherwise("agreed")).otherwise("undecided"))
    return per_run.join(judged, "source_run_id").select(
        "source_run_id", "compared_customers", "sign_errors", "semantic_verdict", outcome.alias("outcome"))


def future_rows(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Input rows dated after the run's analysis date (the UTC day it ended).

    Events are first reduced to one row per run and date, so the join to the
    runs carries a handful of rows per run instead of the raw events.
    """
    per_day = events.groupBy("source_run_id", "event_date").agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"))
    dates = runs.select(F.col("run_id").alias("source_run_id"), F.to_date("end_time").alias("analysis_date"))
    joined = per_day.join(dates, "source_run_id", "left")
    future = F.col("event_date") > F.col("analysis_date")
    agg = joined.groupBy("source_run_id").agg(
        F.any_value("analysis_date").alias("analysis_date"),
        F.sum(F.when(future, F.col("n")).otherwise(0)).alias("n_future"),
        F.sum(F.when(future, F.col("amount"))).alias("amount_future"))
    listed = F.col("analysis_date").isNotNull()
    return agg.select(
        "source_run_id", "analysis_date",
        F.when(listed, F.col("n_future")).cast("long").alias("future_rows"),
        F.when(listed, F.coalesce("amount_future", F.lit(0.0))).alias("future_amount"),
        F.when(listed, F.col("n_future") == 0).alias("passed"))


def evidence_samples(audited: DataFrame, ltv: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` reproducibly chosen output rows per run (never the whole output).

    Rows are ordered by a hash of the customer id. The ``row_number() <= n``
    filter becomes a per-group limit applied in each task before the shuffle,
    so even a run with a huge output ships ``n`` rows per task; only then are
    the samples restricted to audited runs.
    """
    key_hash = F.sha2(F.coalesce(F.col("customer_id").cast("string"), F.lit("")), 256)
    w = Window.partitionBy("source_run_id").orderBy(key_hash, "customer_id", "ltv", "as_of_date")
    return (ltv.withColumn("sample_rank", F.row_number().over(w))
            .filter(F.col("sample_rank") <= n)
            .join(audited.select("source_run_id"), "source_run_id", "left_semi")
            .select("source_run_id", "sample_rank", "customer_id", "ltv", "as_of_date"))


def approx_input_customers(events: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct input customers per run, from one HyperLogLog sketch each.

    Tasks keep a fixed-size sketch per run and the final aggregate merges them, so the
    events are read once and no (run, customer) pairs are shuffled. Small sets are
    held exactly by the sketch.
    """
    return events.groupBy("source_run_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_buckets)).alias("approx_keys"))
