"""Risk score, severity and verdict of a run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score weights of the default formula: points per failed metric, for a
# semantic policy failure and for a run that did not succeed; the sum is
# capped at 100.
POINTS_PER_FAILED_METRIC = 15.0
POINTS_SEMANTIC_FAILURE = 35.0
POINTS_RUN_FAILED = 25.0
MAX_SCORE = 100.0

# Severity bounds (critical, high, medium) of the shipped policies.
DEFAULT_BOUNDS = (80.0, 60.0, 30.0)


def risk_score(failed_checks: Column, semantic_failed: Column, run_failed: Column) -> Column:
    """``min(100, 15 * failed checks + 35 * semantic failure + 25 * run failed)``."""
    points = (failed_checks.cast("double") * POINTS_PER_FAILED_METRIC
              + F.when(semantic_failed, POINTS_SEMANTIC_FAILURE).otherwise(0.0)
              + F.when(run_failed, POINTS_RUN_FAILED).otherwise(0.0))
    return F.least(F.lit(MAX_SCORE), points)


def severity(score: Column, bounds: tuple[float, float, float] = DEFAULT_BOUNDS) -> Column:
    critical, high, medium = bounds
    return (F.when(score >= critical, "CRITICAL").when(score >= high, "HIGH")
            .when(score >= medium, "MEDIUM").when(score > 0, "LOW").otherwise("NONE"))


def verdict(score: Column, fail_bound: float = 30.0) -> Column:
    return F.when(score >= fail_bound, "FAIL").when(score > 0, "WARN").otherwise("PASS")


SEVERITY_ORDER = ["NONE", "LOW", "MEDIUM", "HIGH", "CRITICAL"]


def severity_rank(col: Column) -> Column:
    """0 for NONE up to 4 for CRITICAL."""
    return F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), col) - 1
