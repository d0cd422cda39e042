"""A job's reports in order of time: incidents, and the output that may be released."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.functions.scoring import severity_rank
from runaudit.operators.common import running_sum

ORDER = ["end_time", "source_run_id"]


def quality_incidents(reports: DataFrame, metrics: DataFrame) -> DataFrame:
    """Unbroken series of a job's reports that did not pass, with what failed and the run that ended each.

    ``reports`` has ``source_job_id``, ``end_time``, ``score``, ``severity`` and
    ``verdict`` of each run; ``metrics`` the stored metric rows. Reports are
    numbered by the passes before them, so an incident is a number that they
    share, and the next pass is the one that ends it.
    """
    passed = F.col("verdict") == "PASS"
    counted = running_sum(reports.withColumn("passes", passed.cast("long")), ["source_job_id"], ORDER, "passes")
    failed = metrics.where(~F.col("passed")).groupBy("source_run_id").agg(F.collect_set("metric_key").alias("failed"))
    place = F.struct(*ORDER)
    incidents = counted.where(~passed).join(failed, "source_run_id", "left").groupBy("source_job_id", "passes").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("runs"), F.max("score").alias("max_score"),
        F.max_by("severity", F.struct("score", severity_rank(F.col("severity")))).alias("worst_severity"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("failed")))).alias("failed_metrics"))
    ends = counted.where(passed).select("source_job_id", (F.col("passes") - 1).alias("passes"), F.col("source_run_id").alias("resolved_run_id"),
                                        F.col("end_time").alias("resolved_at"))
    return incidents.join(ends, ["source_job_id", "passes"], "left").select(
        "source_job_id", F.col("first.source_run_id").alias("first_run_id"), F.col("last.source_run_id").alias("last_run_id"), "runs",
        F.col("first.end_time").alias("started_at"), "resolved_run_id", "resolved_at", "max_score", "worst_severity", "failed_metrics")


def released_runs(reports: DataFrame) -> DataFrame:
    """Each job's newest run that passed, as ``(source_job_id, released)``; jobs without one have no row."""
    return reports.where("verdict = 'PASS'").groupBy("source_job_id").agg(F.max(F.struct(*ORDER)).alias("released"))


def held_back_runs(reports: DataFrame, released: DataFrame) -> DataFrame:
    """Reported runs after their job's released one, or all of a job that has none."""
    return reports.join(released, "source_job_id", "left").where(
        F.col("released").isNull() | (F.struct(*ORDER) > F.col("released"))).select(
            "source_job_id", "source_run_id", "end_time", "verdict", F.col("released.source_run_id").alias("released_run_id"))


def release_ltv(customer_ltv: DataFrame, released: DataFrame, held_back: DataFrame) -> DataFrame:
    """The customer values of each job's released run, and how many later runs are held back."""
    counts = held_back.groupBy("source_job_id").agg(F.count("*").alias("held_back"))
    runs = released.join(counts, "source_job_id", "left").select(
        "source_job_id", F.col("released.source_run_id").alias("source_run_id"), F.coalesce("held_back", F.lit(0)).alias("held_back"))
    return customer_ltv.join(runs, "source_run_id").select("source_job_id", "customer_id", "ltv", "as_of_date", "source_run_id", "held_back")
