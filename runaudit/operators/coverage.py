"""Customer coverage of any period from one small summary per run.

A summary holds two theta sketches: of the customers in a run's input and of
those in its output. Sketches are merged and subtracted, so a period is answered
from the stored summaries alone, and a customer that one run missed but another
wrote is not missed. A sketch is exact up to its size; beyond it, an estimate is
off by about one part in ninety of all customers compared (one standard error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the hashes that a sketch holds.
SKETCH_SIZE = 13


def summarize_runs(customer_events: DataFrame, customer_ltv: DataFrame, runs: DataFrame) -> DataFrame:
    """``(run_id, job_id, end_time, input_customers, written_customers)``: the sketches of every listed run with data."""
    def sketch(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.col("source_run_id").alias("run_id")).agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias(name))

    found = sketch(customer_events, "input_customers").join(sketch(customer_ltv, "written_customers"), "run_id", "full")
    return found.join(runs.select("run_id", "job_id", "end_time"), "run_id").select(
        "run_id", "job_id", "end_time", "input_customers", "written_customers")


def customer_coverage(summaries: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Customers in the input, in the output, and in no output, per job and period.

    With both days, the period is the UTC days from the first to the last;
    otherwise each calendar month is one.
    """
    day = F.to_date("end_time")
    if first_day and last_day:
        start = F.to_date(F.lit(first_day))
        summaries = summaries.where(day.between(start, F.to_date(F.lit(last_day))))
    else:
        start = F.trunc("end_time", "month")
    # an empty sketch stands in for runs that have only one of both tables
    merged = summaries.groupBy("job_id", start.alias("period_start")).agg(
        *[F.theta_union_agg(c, SKETCH_SIZE).alias(c) for c in ("input_customers", "written_customers")])
    estimate = F.theta_sketch_estimate
    return merged.select("job_id", "period_start", estimate("input_customers").alias("input_customers"),
                         estimate("written_customers").alias("written_customers"),
                         estimate(F.theta_difference("input_customers", "written_customers")).alias("missed_customers"))
