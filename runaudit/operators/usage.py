"""Model usage figures from the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def model_usage(replies: DataFrame) -> DataFrame:
    """Daily calls, failures, empty replies and latency figures.

    The 95th percentile is exact and discrete: the smallest latency with at
    least 95% of the day's calls at or below it.
    """
    return (replies.groupBy(F.to_date("replied_at").alias("day")).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("error").isNotNull()).alias("failed_calls"),
        F.count_if(F.col("reply") == "").alias("empty_replies"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency_ms)").cast("long").alias("p95_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms")))


def approx_latency_quantiles(replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily latency quantiles from a mergeable sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (replies.groupBy(F.to_date("replied_at").alias("day")).agg(q.alias("q"))
            .select("day", F.col("q")[0].alias("p50_latency_ms"), F.col("q")[1].alias("p95_latency_ms"),
                    F.col("q")[2].alias("p99_latency_ms")))
