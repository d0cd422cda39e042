"""The analysis of every requested run, as one lazy plan with named parts.

``Analysis`` builds each intermediate result once (normalized runs, audited
runs, output profile, snapshots, replies, diffs, gate, invocations) and every
report-side query picks the part it needs. Nothing is collected; each part is
a DataFrame that Catalyst plans together with its consumer.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.operators import policy as pol
from runaudit.operators import quality, reports, review, runs
from runaudit.operators.common import spread
from runaudit.sources.store import write_part
from runaudit.sources.tables import InputTables

DEFAULT_NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def ts(value: dt.datetime | str) -> Column:
    """A timestamp literal (UTC)."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


class Analysis:
    """Named parts of the run analysis over one set of input tables."""

    def __init__(self, tables: InputTables, now: dt.datetime | str = DEFAULT_NOW,
                 endpoint: str = reports.DEFAULT_ENDPOINT, active_version: str = pol.ACTIVE_VERSION,
                 materialize: bool = True):
        self.t = tables
        self.now = now
        self.endpoint = endpoint
        self.active_version = active_version
        self.materialize = materialize

    def _shared(self, df: DataFrame) -> DataFrame:
        """Compute a part that many branches read once, into the checkpoint folder.

        The audited runs, their snapshots, replies and metrics are each read by
        several later joins; without this every branch would re-plan and re-run
        them (the report plan has hundreds of nodes otherwise), and the lineage
        of the report would reach back through every input scan.
        """
        return write_part(df, "analysis") if self.materialize else df

    @property
    def now_col(self) -> Column:
        return ts(self.now)

    # --- runs -------------------------------------------------------------
    @cached_property
    def runs(self) -> DataFrame:
        return runs.normalize_runs(self.t.raw_runs, extended=True)

    @cached_property
    def audited(self) -> DataFrame:
        """Requested runs that the listing knows, with request and run fields."""
        req = self.t.analysis_requests.select("source_run_id", "source_job_id", "scenario", "report_locale")
        run = self.runs.select(F.col("run_id").alias("source_run_id"), "job_id", "result_state", "end_time",
                               "duration_ms")
        return self._shared(req.join(run, "source_run_id"))

    # --- output quality ---------------------------------------------------
    @cached_property
    def profile(self) -> DataFrame:
        return quality.output_profile(self.audited, self.t.customer_ltv, self.t.customer_events)

    @cached_property
    def wide(self) -> DataFrame:
        return self._shared(quality.quality_wide(self.audited, self.profile))

    @cached_property
    def quality_metrics(self) -> DataFrame:
        return quality.quality_metrics(self.wide, self.now_col)

    # --- sources and model review -------------------------------------------
    @cached_property
    def tasks(self) -> DataFrame:
        return review.resolve_tasks(self.audited.select(F.col("source_run_id").alias("run_id"), "job_id"),
                                    self.t.run_tasks)

    @cached_property
    def snapshots(self) -> DataFrame:
        return self._shared(review.capture_sources(self.tasks, self.t.source_files, self.now_col))

    @cached_property
    def latest(self) -> DataFrame:
        """The reply that counts for each audited run."""
        replies = self.t.model_replies.join(self.audited.select("source_run_id"), "source_run_id", "left_semi")
        return self._shared(review.latest_replies(replies))

    @cached_property
    def parsed(self) -> DataFrame:
        return review.parse_replies(self.latest)

    @cached_property
    def diffs(self) -> DataFrame:
        return self._shared(review.extract_diffs(self.latest))

    @cached_property
    def matches(self) -> DataFrame:
        return self._shared(review.match_diff_sources(self.diffs, self.snapshots))

    @cached_property
    def validated(self) -> DataFrame:
        return review.validate_diffs(self.diffs, self.matches)

    @cached_property
    def gate(self) -> DataFrame:
        return self._shared(review.semantic_gate(self.audited, self.parsed, self.snapshots))

    @cached_property
    def rejections(self) -> DataFrame:
        return review.diff_rejections(self.gate, self.diffs, self.matches, self.validated)

    @cached_property
    def invocations(self) -> DataFrame:
        return review.invocation_log(self.latest, self.diffs, self.rejections, self.endpoint)

    # --- policy ---------------------------------------------------------
    @cached_property
    def versions(self) -> DataFrame:
        return pol.policy_versions(self.t.policy_files, self.active_version)

    # --- reports --------------------------------------------------------
    @cached_property
    def run_facts(self) -> DataFrame:
        """Request, run, metrics and active policy of every audited run (no model parts)."""
        base = spread(self.audited.drop("result_state"), "source_run_id").join(self.wide, "source_run_id")
        return pol.with_policy(base, self.versions, self.active_version,
                               columns=("policy_hash", "policy_snapshot", "semantic_instructions",
                                        "weight_execution", "weight_data_quality", "weight_semantics",
                                        "bound_critical", "bound_high", "bound_medium"))

    @cached_property
    def facts(self) -> DataFrame:
        """One row per audited run with everything a report is made of."""
        inv = self.invocations.select("source_run_id", F.col("status").alias("llm_status"),
                                      F.col("error").alias("llm_error"))
        return (self.run_facts
                .join(self.gate.select("source_run_id", "semantic_failed", "semantic_finding"), "source_run_id")
                .join(inv, "source_run_id", "left")
                .join(self.validated.select("source_run_id", "suggested_diff"), "source_run_id", "left"))

    @cached_property
    def evidence(self) -> DataFrame:
        return reports.run_evidence(self.facts)

    @cached_property
    def metrics(self) -> DataFrame:
        return reports.run_metrics(self.quality_metrics, self.gate, self.now_col)

    @cached_property
    def reports(self) -> DataFrame:
        return reports.report_rows(self.facts, self.now_col, self.endpoint)

    @cached_property
    def prompts(self) -> DataFrame:
        return review.judge_prompts(self.run_facts, self.snapshots)
