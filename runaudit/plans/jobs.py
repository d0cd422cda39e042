"""The audit's jobs over a folder of input tables, one callable per result.

Each function takes ``(spark, folder)``: ``folder`` holds one parquet file per
input table. Jobs that change audit tables write them to a ``TableStore``
named after the input folder (see ``store_for``) and return the rows they
wrote. Parameters have the defaults the jobs run with in production.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.operators import chat, coverage, history, model, policy, quality, registry, remediation, reports, review, runs, usage, watch
from runaudit.plans.analysis import DEFAULT_NOW, Analysis, ts
from runaudit.session import store_root
from runaudit.sources.store import TableStore, write_part
from runaudit.sources.tables import InputTables

# Tables that jobs only ever add rows to: each write stores its new rows alone.
LOG_TABLES = ("llm_invocations", "watch_audit_log", "registry_rejections", "model_replies", "chat_answers")
CURSOR_TIME = "2026-12-01 00:00:00"
# The auditor's own analysis and watcher jobs, which it never audits.
RESERVED_JOBS = [400000000000229, 400000000000331]


def store_for(spark: SparkSession, folder: str) -> TableStore:
    """The store of audit tables derived from one input folder."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{store_root(spark)}/{tag}", append_only=LOG_TABLES)


def materialize(df: DataFrame) -> DataFrame:
    """Compute once into the shared checkpoint folder, so a table write and
    the returned rows do not run the plan twice and the lineage is cut."""
    return write_part(df, "job")


def _rows_of(written: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of a written table that belong to the given runs, in table column order."""
    return written.join(runs.select("source_run_id"), "source_run_id", "left_semi").select(*written.columns)


def _analysis(spark: SparkSession, folder: str, now=DEFAULT_NOW, only: DataFrame | None = None) -> Analysis:
    """The analysis of every requested run, or of those among the ``source_run_id`` of ``only``."""
    tables = InputTables(spark, folder)
    if only is not None:
        few = tables.analysis_requests.join(only.select("source_run_id").distinct(), "source_run_id", "left_semi")
        tables = tables.of_requests(materialize(few))
    return Analysis(tables, now=now)


def _newest_page(spark: SparkSession, folder: str, limit: int) -> Analysis:
    """The analysis of the runs on the newest page: all reports are made now, so the greatest run ids are the newest."""
    t = InputTables(spark, folder)
    listed = t.analysis_requests.select("source_run_id").join(
        t.raw_runs.select(F.col("run_id").alias("source_run_id")), "source_run_id", "left_semi")
    return _analysis(spark, folder, only=listed.orderBy(F.desc("source_run_id")).limit(reports.clamp_limit(limit)))


# --- runs -------------------------------------------------------------------

def normalize_runs(spark, folder):
    """One typed row per run from repeated listings: UTC times, non-negative duration, result
    (UNKNOWN when missing), scenario parameter and first listing time."""
    return runs.normalize_runs(InputTables(spark, folder).raw_runs)


def recent_runs(spark, folder, n: int = 25):
    """The latest ``n`` finished runs of every job, numbered newest first (a run page per job)."""
    return runs.recent_runs(_analysis(spark, folder).runs, n)


def job_failure_trend(spark, folder):
    """Daily runs, failures, failure rate and mean duration per job, to spot degrading jobs."""
    return runs.job_failure_trend(_analysis(spark, folder).runs)


def listing_lag_by_job(spark, folder):
    """How long each job's runs take to appear in the listing, and how many appear over an hour late
    or more than once; late listings are what a cursor without lateness allowance loses."""
    return runs.listing_lag_by_job(InputTables(spark, folder).raw_runs)


def approx_job_durations(spark, folder):
    """Approximate 50th, 90th and 99th percentile run duration per job, to size alerts."""
    return runs.approx_job_durations(_analysis(spark, folder).runs)


def duration_baselines(spark, folder, n: int = 20, min_history: int = 5):
    """Median and MAD of each run's previous 20 successful runs of its job, per duration dimension
    (setup, queue, execution, total)."""
    return runs.duration_baselines(_analysis(spark, folder).runs, n, min_history)


def duration_anomalies(spark, folder, z: float = 3.5):
    # written first: a filter on the z-score would otherwise be pushed below
    # the median and MAD steps and make Catalyst recompute them inside it
    """Runs abnormally slow for their job: modified z-score above ``z`` on a duration dimension."""
    return runs.duration_anomalies(write_part(duration_baselines(spark, folder), "baselines"), z)


def duration_shifts(spark, folder):
    """Since when a job is slower: the run from which its setup, queue, execution or total time stays at a
    higher level."""
    return runs.duration_shifts(_analysis(spark, folder).runs)


def rollup_run_timeline(spark, folder):
    """One row per job and run from the hourly run timeline: start, end, result and number of periods,
    with the live listings where the timeline lags."""
    t = InputTables(spark, folder)
    return runs.rollup_run_timeline(t.run_periods, t.raw_runs)


# --- LTV job and output quality ----------------------------------------------

def build_customer_ltv(spark, folder, absolute: bool = False):
    """Run the LTV job over every run's input, replacing each run's output."""
    t = InputTables(spark, folder)
    listed = _analysis(spark, folder).runs
    rows = materialize(quality.build_customer_ltv(t.customer_events, listed, absolute))
    # a listed run whose input is now empty loses its old output, too
    keys = t.customer_events.select("source_run_id").union(listed.select("run_id"))
    store_for(spark, folder).replace_by_key("customer_ltv", rows, keys, ["source_run_id"])
    return rows


def output_profile(spark, folder):
    """One pass over each audited run's LTV output: rows, distinct, NULL and duplicate keys,
    negative values, latest date, and the input's customer count."""
    return _analysis(spark, folder).profile


def quality_metrics(spark, folder, now=DEFAULT_NOW):
    """Five quality metrics per audited run with threshold and pass flag, replacing each run's
    stored metric rows."""
    a = _analysis(spark, folder, now)
    written = store_for(spark, folder).replace_by_key("quality_metrics", a.quality_metrics, a.audited,
                                                      ["source_run_id"])
    return _rows_of(written, a.audited)


def quality_scores(spark, folder):
    """Score, severity and verdict of each audited run from execution and output quality alone,
    before any model judgment."""
    return quality.quality_scores(_analysis(spark, folder).wide)


def job_quality_summary(spark, folder):
    """Per job: audited runs by verdict, failed runs, mean score, worst severity and last end time."""
    a = _analysis(spark, folder)
    return quality.job_quality_summary(quality.quality_scores(a.wide), a.runs)


def key_count_consistency(spark, folder):
    """Whether each LTV run's output covers exactly its input's customers, by count and by set."""
    t = InputTables(spark, folder)
    return quality.key_count_consistency(t.customer_events, t.customer_ltv)


def reconcile_ltv(spark, folder):
    """Customers whose written LTV differs from the net revenue of the run's input (refunds must
    reduce it)."""
    t = InputTables(spark, folder)
    return quality.reconcile_ltv(t.customer_events, t.customer_ltv)


def judge_accuracy(spark, folder):
    """Whether the model's verdict on each run agrees with the signs in its written LTV."""
    a = _analysis(spark, folder)
    gate = a.gate.join(a.audited.select("source_run_id", "result_state"), "source_run_id")
    return quality.judge_accuracy(a.t.customer_events, a.t.customer_ltv, gate)


def future_rows(spark, folder):
    """Per LTV run, input rows dated after the run's analysis date, which the policy forbids using."""
    return quality.future_rows(InputTables(spark, folder).customer_events, _analysis(spark, folder).runs)


def evidence_samples(spark, folder, n: int = 20):
    """Up to ``n`` reproducibly chosen output rows per audited run, the only rows a model may see."""
    a = _analysis(spark, folder)
    return quality.evidence_samples(a.audited, a.t.customer_ltv, n)


def approx_input_customers(spark, folder):
    """Approximate distinct input customers per LTV run (the completeness denominator) for very
    large inputs."""
    return quality.approx_input_customers(InputTables(spark, folder).customer_events)


def customer_coverage(spark, folder, first_day: str | None = None, last_day: str | None = None):
    """Per job and period, how many input customers got a value from at least one run.

    Stores a small summary of each run first; ``coverage.customer_coverage``
    answers other periods from the stored summaries alone.
    """
    a = _analysis(spark, folder)
    store = store_for(spark, folder)
    rows = materialize(coverage.summarize_runs(a.t.customer_events, a.t.customer_ltv, a.runs))
    store.upsert("customer_sketches", rows, ["run_id"])
    return coverage.customer_coverage(rows, first_day, last_day)


def _report_history(a: Analysis) -> DataFrame:
    """Verdict, score and end time of every report: no sources, diffs or policy texts."""
    scored = quality.final_scores(a.wide.join(a.gate.select("source_run_id", "semantic_failed"), "source_run_id"))
    return materialize(scored.join(a.audited.select("source_run_id", "source_job_id", "end_time"), "source_run_id"))


def quality_incidents(spark, folder):
    """When each job's results went bad, what failed, how bad it got, and which run ended it."""
    a = _analysis(spark, folder)
    return history.quality_incidents(_report_history(a), a.metrics)


def release_ltv(spark, folder):
    """Each job's customer values from its newest run that passed the audit.

    Replaces the released rows of every reported job as a whole, and lists the
    runs held back.
    """
    a = _analysis(spark, folder)
    reported = _report_history(a)
    released = history.released_runs(reported)
    held = materialize(history.held_back_runs(reported, released))
    rows = materialize(history.release_ltv(a.t.customer_ltv, released, held.where("released_run_id IS NOT NULL")))
    store, jobs_ = store_for(spark, folder), reported.select("source_job_id")
    store.replace_by_key("released_ltv", rows, jobs_, ["source_job_id"])
    store.replace_by_key("held_back_runs", held, jobs_, ["source_job_id"])
    return rows


# --- sources and model review -----------------------------------------------

def resolve_tasks(spark, folder):
    """Notebook tasks of each requested run: its own task list, or its job's definition when it
    lists none."""
    return _analysis(spark, folder).tasks


def capture_sources(spark, folder, now=DEFAULT_NOW):
    """Capture sources of every requested run, replacing each run's snapshots."""
    a = _analysis(spark, folder, now)
    store_for(spark, folder).replace_by_key("source_snapshots", a.snapshots, a.audited, ["source_run_id"])
    return a.snapshots


def parse_replies(spark, folder):
    """Semantic verdict and finding of every stored model reply."""
    return review.parse_replies(InputTables(spark, folder).model_replies)


def extract_diffs(spark, folder):
    """The unified diff proposed in every reply, split into header, removed lines and context count."""
    return review.extract_diffs(InputTables(spark, folder).model_replies)


def match_diff_sources(spark, folder):
    """Whether each run's proposed diff names a captured file that contains every removed line."""
    return _analysis(spark, folder).matches


def validate_diffs(spark, folder):
    """Accept a run's diff by format and source verification; accepted diffs go into the report."""
    return _analysis(spark, folder).validated


def diff_rejections(spark, folder):
    """Rejection records for runs judged to break the policy whose diff was missing or unverified."""
    return _analysis(spark, folder).rejections


def semantic_gate(spark, folder):
    """Whether a semantic policy failure counts: the run succeeded, the model said FAIL, its call
    worked and a source snapshot exists."""
    return _analysis(spark, folder).gate.drop("semantic_finding")


def invocation_log(spark, folder, endpoint: str = reports.DEFAULT_ENDPOINT):
    """Record each run's model call, appending to the call log once per call."""
    a = Analysis(InputTables(spark, folder), endpoint=endpoint)
    rows = materialize(a.invocations)
    store_for(spark, folder).insert_if_absent("llm_invocations", rows, ["source_run_id", "invoked_at"])
    return rows


def judge_prompts(spark, folder):
    """One structured judging prompt per audited run: language, scenario, result, policy hash and
    rules, evidence and captured sources."""
    return _analysis(spark, folder).prompts


def judge_runs(spark, folder, client_factory, now=DEFAULT_NOW, partitions: int | None = None):
    """Call the judging model once per audited run whose prompt has no stored reply.

    ``client_factory`` makes the model's client (see ``operators.model``). New
    replies are stored under their run and prompt hash before they are
    returned, so neither a second action nor a rerun calls the model again.
    Returns the stored replies to the current prompts.
    """
    return _judge(store_for(spark, folder), _analysis(spark, folder, now), client_factory, partitions)


def _judge(store: TableStore, a: Analysis, client_factory, partitions: int | None = None) -> DataFrame:
    keys = ["source_run_id", "prompt_hash"]
    prompts = materialize(review.prompt_text(a.prompts))
    known = store.read("model_replies")
    new = materialize(model.judge_runs(prompts, client_factory, ts(a.now), partitions=partitions,
                                       stored=known.select(*keys).union(a.t.model_replies.select(*keys))))
    store.insert_if_absent("model_replies", new, keys)
    asked = prompts.select("source_run_id", F.sha2("prompt", 256).alias("prompt_hash"))
    stored = store.read("model_replies")
    return stored.join(asked, keys, "left_semi").select(*stored.columns)


def _fixed_sources(a: Analysis) -> DataFrame:
    """The notebooks that the accepted diff of each run fixes."""
    accepted = a.diffs.join(a.validated.where("accepted").select("source_run_id"), "source_run_id", "left_semi")
    texts = review.capture_sources(a.tasks.select("source_path").distinct().withColumns(
        {"source_run_id": F.lit(0), "task_key": F.lit("")}), a.t.source_files, a.now_col).select("source_path", "source_text")
    return remediation.fixed_sources(accepted, a.tasks, texts)


def remediation_queue(spark, folder):
    """Worklist for source owners: each notebook with a verified fix, the runs and jobs it affects, and
    the newest proposed diff."""
    a = _analysis(spark, folder)
    runs_ = a.audited.select("source_run_id", "job_id", "end_time") \
        .join(a.gate.select("source_run_id", "semantic_failed"), "source_run_id") \
        .join(a.validated.where("accepted").select("source_run_id", "suggested_diff"), "source_run_id")
    return remediation.remediation_queue(_fixed_sources(a), runs_)


def patch_sources(spark, folder):
    """The corrected text of every notebook with a verified fix, or the part of the diff that does not
    fit. Stored sources stay as they are."""
    a = _analysis(spark, folder)
    whole = a.t.source_files.where("content IS NOT NULL").select("source_path", review.decode_source(F.col("content")).alias("source_text"))
    return remediation.patch_sources(_fixed_sources(a), a.diffs, whole)


# --- policies ---------------------------------------------------------------

def policy_versions(spark, folder, active_version: str = policy.ACTIVE_VERSION):
    """Version, text-mode snapshot, SHA-256 and rule count of every policy document, marking the
    active one."""
    return policy.policy_versions(InputTables(spark, folder).policy_files, active_version).select(
        "policy_path", "policy_version", "policy_hash", "policy_snapshot", "semantic_rules", "active", "created_at")


def route_policies(spark, folder):
    """The policy each watched job runs under, falling back to the active policy for an unknown
    version."""
    t = InputTables(spark, folder)
    return policy.route_policies(t.watched_jobs, policy.policy_versions(t.policy_files))


def policy_impact(spark, folder):
    """Every audited run scored under the limits of each policy version, and whether its severity or
    verdict would change."""
    a = _analysis(spark, folder)
    return policy.policy_impact(a.wide.join(a.gate.select("source_run_id", "semantic_failed"), "source_run_id"), a.versions)


def policy_drift(spark, folder):
    """Where the policy a report used differs from the policy now routed to its job, line by line."""
    a = _analysis(spark, folder)
    routes = policy.route_policies(a.t.watched_jobs, a.versions)
    used = policy.with_policy(a.audited.select("source_run_id", "source_job_id"), a.versions)  # the policy of every report
    return policy.policy_drift(used, routes, a.versions)


def policy_changes(spark, folder):
    """What changed, line by line, between the policy that reports used and the one now routed to their jobs,
    and how many reports each change concerns."""
    drift = policy_drift(spark, folder)
    return policy.policy_changes(drift, policy.policy_versions(InputTables(spark, folder).policy_files))


# --- reports ----------------------------------------------------------------

def run_evidence(spark, folder):
    """The ordered evidence of each audited run: result, duration, five metrics, a model error, a
    semantic finding."""
    return _analysis(spark, folder).evidence


def run_metrics(spark, folder, now=DEFAULT_NOW):
    """Stored metric rows of each audited run: five quality metrics plus a semantic violation row,
    replacing the run's rows."""
    a = _analysis(spark, folder, now)
    written = store_for(spark, folder).replace_by_key("quality_metrics", a.metrics, a.audited, ["source_run_id"])
    return _rows_of(written, a.audited)


def run_reports(spark, folder, now=DEFAULT_NOW):
    """The report of every audited run, upserted into the report table."""
    a = _analysis(spark, folder, now)
    rows = materialize(a.reports)  # an upsert reads its input twice (keys and rows)
    store_for(spark, folder).upsert("run_reports", rows, ["source_run_id"])
    return rows


def localize_reports(spark, folder):
    """Summary language and message of each report, chosen by scenario and locale with a fallback
    message."""
    return reports.localize_reports(_analysis(spark, folder).audited)


def latest_reports(spark, folder, limit: int = 50):
    """The report list page: newest reports without evidence, diff or policy text."""
    return reports.latest_reports(_newest_page(spark, folder, limit).reports, limit)


def filter_reports(spark, folder, verdicts=("FAIL",), scenarios=None, severities=None, limit: int = 50):
    """The report list filtered by verdict, scenario and severity, newest first."""
    return reports.filter_reports(_analysis(spark, folder).reports, verdicts, scenarios, severities, limit)


def report_kpis(spark, folder, limit: int = 50):
    """Headline figures over the latest reports: totals by verdict and newest policy version."""
    return reports.report_kpis(_newest_page(spark, folder, limit).reports, limit)


def report_detail(spark, folder, run_ids: list[int] | None = None):
    """Each report with its metrics sorted by key and the evidence users may see."""
    ids = None if run_ids is None else spark.createDataFrame([(int(i),) for i in run_ids], "source_run_id long")
    a = _analysis(spark, folder, only=ids)
    return reports.report_detail(a.reports, a.metrics, a.evidence)


def visible_evidence(spark, folder):
    """Evidence items shown to users, one row each; model error items are hidden."""
    return reports.visible_evidence(_analysis(spark, folder).evidence)


def scenario_outcomes(spark, folder):
    """Report counts per requested scenario label and score, by verdict."""
    return reports.scenario_outcomes(_analysis(spark, folder).reports)


def weighted_score(spark, folder):
    """Opt-in policy-weighted score of each audited run from execution, data quality and semantic
    results."""
    return reports.weighted_score(_analysis(spark, folder).facts)


# --- model usage ------------------------------------------------------------

def model_usage(spark, folder):
    """Daily model calls, failures, empty replies and latency figures."""
    return usage.model_usage(InputTables(spark, folder).model_replies)


def approx_latency_quantiles(spark, folder):
    """Approximate daily median, 95th and 99th percentile model latency."""
    return usage.approx_latency_quantiles(InputTables(spark, folder).model_replies)


# --- watcher ----------------------------------------------------------------

def new_runs(spark, folder, cursor_time: str = CURSOR_TIME):
    """Finished runs of active watched jobs that a tick must analyse: first listed since the cursor
    time and above their job's cursor."""
    a = _analysis(spark, folder)
    return watch.new_runs(a.runs, a.t.watched_jobs, ts(cursor_time))


def late_runs(spark, folder, cursor_time: str = CURSOR_TIME):
    """Runs that arrived at or below their job's cursor with no request, so they can be reviewed or
    backfilled instead of lost."""
    a = _analysis(spark, folder)
    return watch.late_runs(a.runs, a.t.watched_jobs, a.t.analysis_requests, ts(cursor_time))


def _add_requests(store: TableStore, requests: DataFrame) -> None:
    """Store the requests that the stored table lacks; those it has keep their state."""
    store.insert_if_absent("analysis_requests", requests.dropDuplicates(["source_run_id"]), ["source_run_id"])


def enqueue_requests(spark, folder, cursor_time: str = CURSOR_TIME, now=DEFAULT_NOW, default_locale: str = "ko"):
    """Queue one PENDING request per new run that has none."""
    a = _analysis(spark, folder)
    new = watch.new_runs(a.runs, a.t.watched_jobs, ts(cursor_time))
    rows = materialize(watch.enqueue_requests(new, a.t.analysis_requests, ts(now), default_locale))
    store = store_for(spark, folder)
    _add_requests(store, a.t.analysis_requests)
    store.insert_if_absent("analysis_requests", rows, ["source_run_id"])
    return rows


def _store_cursors(store: TableStore, cursors: DataFrame) -> None:
    """Store each job's cursor unless the stored one is further on: a stored cursor never moves back."""
    stored = store.read("watcher_state")
    store.overwrite("watcher_state", watch.furthest_cursors(stored.unionByName(cursors.select(*stored.columns))))


def advance_cursors(spark, folder, now=DEFAULT_NOW):
    """Each active job's cursor: the greatest run seen by ``now``. Also moves the stored cursors, never back."""
    a = _analysis(spark, folder)
    rows = materialize(watch.advance_cursors(a.runs, a.t.watched_jobs, ts(now), seen_until=ts(now)))
    _store_cursors(store_for(spark, folder), rows)
    return rows


def reconcile_requests(spark, folder, now=DEFAULT_NOW):
    """RUNNING requests whose analyzer run ended without success become FAILED with its message."""
    a = _analysis(spark, folder)
    return watch.reconcile_requests(a.t.analysis_requests, a.runs, ts(now))


def watcher_tick(spark, folder, now=DEFAULT_NOW, default_locale: str = "ko", carry_state: bool = False):
    """One watcher tick: next request table first, then the cursors.

    By default the tick starts from the input request table with no prior
    cursors. With ``carry_state`` it continues from the request table and
    cursors its previous tick wrote, so ticks can be repeated or resumed
    after a stop without enqueuing a run twice. Either way, a stored request
    never returns to an earlier state.
    """
    return _tick(store_for(spark, folder), _analysis(spark, folder), now, default_locale, carry_state)[1]


def _tick(store: TableStore, a: Analysis, now, default_locale: str, carry_state: bool) -> tuple[DataFrame, DataFrame]:
    """Run a tick and store its tables; the requests before and after it."""
    requests, prior = a.t.analysis_requests, None
    if carry_state and store.exists("analysis_requests"):
        requests = store.read("analysis_requests")
    if carry_state and store.exists("watcher_state"):
        prior = store.read("watcher_state")
    next_requests, next_cursors = watch.watcher_tick(requests, a.runs, a.t.watched_jobs, ts(now),
                                                     default_locale, prior)
    written = materialize(next_requests)
    stored = store.read("analysis_requests")
    store.overwrite("analysis_requests", watch.furthest_requests(stored.unionByName(written.select(*stored.columns))))
    _store_cursors(store, next_cursors)
    return requests, written


def watcher_catch_up(spark, folder):
    """A watcher restart after downtime: daily ticks replayed in order, which runs each enqueues and
    which it skips."""
    a = _analysis(spark, folder)
    return watch.watcher_catch_up(a.runs, a.t.watched_jobs)


def eligible_runs(spark, folder, reserved=tuple(RESERVED_JOBS), backfill_hours: float = 0,
                  extra_run_ids: list[int] | None = None):
    """Runs the auditor may analyse: active watched jobs, never its own jobs, from activation on,
    plus a backfill window and named runs."""
    a = _analysis(spark, folder)
    named = None
    if extra_run_ids:
        named = spark.createDataFrame([(int(i),) for i in extra_run_ids], "run_id long")
    return watch.eligible_runs(a.runs, a.t.watched_jobs, list(reserved), backfill_hours, named)


def queue_backlog(spark, folder):
    """The analysis queue per status: oldest request, requests without an analyzer, analyzers not
    listed, requests that would fail."""
    a = _analysis(spark, folder)
    return watch.queue_backlog(a.t.analysis_requests, a.runs)


# --- registry console ---------------------------------------------------------

def _decisions(t: InputTables) -> DataFrame:
    return registry.command_decisions(t.registry_commands, t.watched_jobs, t.jobs)


def validate_registry_commands(spark, folder):
    """Each console command checked in order against the registry left by earlier accepted ones:
    accepted or the first rejection reason."""
    return registry.validate_registry_commands(_decisions(InputTables(spark, folder)))


def registry_audit_events(spark, folder):
    """Audit events of the accepted commands, appended once to the audit log."""
    t = InputTables(spark, folder)
    events = materialize(registry.registry_audit_events(registry.applied_commands(_decisions(t), t.watched_jobs)))
    store_for(spark, folder).insert_if_absent(
        "watch_audit_log", events.withColumn("details_json", F.to_json("details")), ["event_id"])
    return events


def apply_registry_commands(spark, folder):
    """Apply console commands: quarantine rejected ones, log accepted ones,
    and write the final registry."""
    t = InputTables(spark, folder)
    decisions = materialize(_decisions(t))
    applied = registry.applied_commands(decisions, t.watched_jobs)
    store = store_for(spark, folder)
    store.insert_if_absent("registry_rejections", decisions.filter(F.col("reject_reason").isNotNull()), ["seq"])
    events = registry.registry_audit_events(applied).withColumn("details_json", F.to_json("details"))
    store.insert_if_absent("watch_audit_log", events, ["event_id"])
    return store.overwrite("watched_jobs", registry.apply_registry_commands(t.watched_jobs, applied))


def search_jobs(spark, folder, term: str = "ltv", limit: int = 40):
    """Visible jobs whose name or id contains the term, marking those already watched."""
    t = InputTables(spark, folder)
    return registry.search_jobs(t.jobs, t.watched_jobs, term, limit)


def registry_status(spark, folder, now=DEFAULT_NOW):
    """The registry page: each watched job with its cursor, access readiness and refreshed name, in
    display order."""
    a = _analysis(spark, folder)
    cursors = watch.advance_cursors(a.runs, a.t.watched_jobs, ts(now), seen_until=ts(now))
    return registry.registry_status(a.t.watched_jobs, a.t.jobs, cursors)


def registry_kpis(spark, folder):
    """Registry headline counts: watched, active, paused and inaccessible jobs."""
    t = InputTables(spark, folder)
    return registry.registry_kpis(t.watched_jobs, t.jobs)


def access_gaps(spark, folder):
    """Permissions to ask an administrator for: watched jobs and notebooks that the auditor cannot read."""
    t = InputTables(spark, folder)
    return registry.access_gaps(t.watched_jobs, t.jobs, t.run_tasks, t.source_files)


def latest_audit(spark, folder, limit: int = 30):
    """The newest registry audit events with parsed details."""
    t = InputTables(spark, folder)
    events = registry.registry_audit_events(registry.applied_commands(_decisions(t), t.watched_jobs))
    return registry.latest_audit(events.withColumn("details_json", F.to_json("details")), limit)


# --- chat -------------------------------------------------------------------

def _chat_parts(spark, folder):
    """The analysis of the runs that open questions are about, the questions, and their history."""
    turns = chat.distinct_turns(InputTables(spark, folder).chat_turns)
    questions = materialize(chat.open_questions(turns))
    return _analysis(spark, folder, only=questions), questions, chat.chat_history(turns, questions)


def chat_history(spark, folder):
    """The prior turns sent with each open chat question: the last six, then only user and assistant
    turns."""
    turns = chat.distinct_turns(InputTables(spark, folder).chat_turns)
    return chat.chat_history(turns, chat.open_questions(turns))


def chat_prompts(spark, folder):
    """Each open chat question validated, with its answer language, history size and the run's
    report verdict and score."""
    a, questions, history = _chat_parts(spark, folder)
    return chat.chat_prompts(questions, history, a.reports)


def report_chat_answers(spark, folder, client_factory, now=DEFAULT_NOW, partitions: int | None = None):
    """Answer every valid open question with the model whose client ``client_factory`` makes.

    Answers are stored under their conversation and prompt before they are
    returned, so neither a second action nor a rerun asks the model again.
    """
    a, questions, history = _chat_parts(spark, folder)
    prompts = chat.chat_prompts(questions, history, a.reports)
    detail = reports.report_detail(a.reports, a.metrics, a.evidence).join(
        a.reports.select("source_run_id", "source_job_id", "scenario", "summary", "policy_snapshot"), "source_run_id")
    texts = materialize(chat.answer_prompts(prompts, history, detail))
    store, keys = store_for(spark, folder), ["conv_id", "prompt_hash"]
    answers = model.answer_questions(texts, client_factory, ts(now), partitions=partitions, stored=store.read("chat_answers"))
    store.insert_if_absent("chat_answers", materialize(answers.join(texts.select("conv_id", "source_run_id"), "conv_id")), keys)
    asked = texts.select("conv_id", F.sha2("prompt", 256).alias("prompt_hash"))
    return store.read("chat_answers").join(asked, keys, "left_semi")


# --- the analyzer job -----------------------------------------------------------

def analyze_requests(spark, folder, now=DEFAULT_NOW, endpoint: str = reports.DEFAULT_ENDPOINT):
    """The analyzer over every requested run, with all of its table changes.

    Writes, in an order that makes a replay harmless: snapshots and metrics
    (replaced per run), the model call log (each call once), reports (upsert),
    and only then the requests, marked COMPLETED.
    """
    store = store_for(spark, folder)
    a = Analysis(InputTables(spark, folder), now=now, endpoint=endpoint)
    _add_requests(store, a.t.analysis_requests)
    return _store_analysis(store, a)


def _store_analysis(store: TableStore, a: Analysis) -> DataFrame:
    """Write all that the analysis of ``a``'s requests yields, and complete them last; returns their reports."""
    keys = a.audited.select("source_run_id")
    store.replace_by_key("source_snapshots", a.snapshots, keys, ["source_run_id"])
    store.replace_by_key("quality_metrics", a.metrics, keys, ["source_run_id"])
    store.insert_if_absent("llm_invocations", a.invocations, ["source_run_id", "invoked_at"])
    written = store.upsert("run_reports", materialize(a.reports), ["source_run_id"])
    done = keys.select("source_run_id", F.lit("COMPLETED").alias("status"), a.now_col.alias("updated_at"))
    store.update_by_key("analysis_requests", done, ["source_run_id"], ["status", "updated_at"])
    return _rows_of(written, keys)


def audit_cycle(spark, folder, now=DEFAULT_NOW, default_locale: str = "ko", carry_state: bool = False,
                client_factory=None, endpoint: str = reports.DEFAULT_ENDPOINT):
    """One cycle of the service: a watcher tick, then the analysis of every request that waits after it.

    Requests whose run is not listed yet go on waiting. A run is judged by its
    stored reply; one without a reply is judged by ``client_factory``'s model,
    or counts as not judged when there is none. With ``carry_state`` the cycle
    goes on from the tables that the one before it left, complete or stopped:
    every write replaces rows by key or adds absent ones, and requests are
    completed last, so what a stopped cycle did not finish is simply done again.
    """
    store = store_for(spark, folder)
    a = _analysis(spark, folder, now)
    before, after = _tick(store, a, now, default_locale, carry_state)
    waiting = materialize(watch.requests_in_state(after, "PENDING").join(
        before.select("source_run_id", F.lit(False).alias("new")), "source_run_id", "left")
        .withColumn("new_request", F.coalesce("new", F.lit(True))).drop("new"))
    tables = {"analysis_requests": waiting.drop("new_request")}
    if client_factory is not None:
        judged = a.t.model_replies.select("source_run_id")
        unjudged = tables["analysis_requests"].join(judged, "source_run_id", "left_anti")
        replies = _judge(store, Analysis(InputTables(spark, folder, {"analysis_requests": unjudged}), now=now), client_factory)
        tables["model_replies"] = a.t.model_replies.unionByName(replies)
    reports_ = _store_analysis(store, Analysis(InputTables(spark, folder, tables), now=now, endpoint=endpoint))
    return reports_.join(waiting.select("source_run_id", "new_request"), "source_run_id").select(
        "source_run_id", "source_job_id", "scenario", "report_locale", "new_request", "verdict", "severity", "score", "suggested_diff")
