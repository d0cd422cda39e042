"""Incidents, releases, duration shifts and coverage against plain Python over the same tables, and on made-up rows."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import median

import pytest

from runaudit.operators import coverage, history, runs
from runaudit.plans import jobs
from runaudit.plans.analysis import Analysis
from runaudit.sources.tables import InputTables

T0 = dt.datetime(2026, 11, 1)


def plain_shift(values):
    """Greatest excess over all splits, comparing all pairs: (excess, split) or None."""
    best = max(((sum((later > earlier) - (later < earlier) for earlier in values[:k] for later in values[k:]), -k)
                for k in range(1, len(values))), default=(0, 0))
    return (best[0], -best[1]) if best[0] > 0 else None


def test_shifts_match_all_pairs(spark):
    rng = random.Random(3)
    series = {1: [5] * 9, 2: list(range(9, 0, -1)), 3: [1, 2, 3, 4], 4: [1, 1, 1, 9, 9, 9], 5: [7]}
    for job in range(6, 20):
        n, at = rng.randrange(5, 40), rng.randrange(1, 30)
        series[job] = [rng.randrange(10) + (6 if k >= at else 0) for k in range(n)]
    rows = [(job * 1000 + k, job, T0 + dt.timedelta(hours=k // 2), "SUCCESS", None, v, v * 3, 4) for job, s in series.items() for k, v in enumerate(s)]
    rows += [(job * 1000 + 999, job, T0, "FAILED", 10 ** 6, 10 ** 6, 10 ** 6, 4) for job in series]
    table = spark.createDataFrame(rows, "run_id long, job_id long, end_time timestamp, result_state string, setup_ms long, queue_ms long, "
                                        "execution_ms long, duration_ms long")
    want = {}
    for job, values in series.items():
        found = plain_shift(values) if len(values) >= 5 else None
        if found:
            u, k = found
            n = len(values)
            p = math.exp(-6 * u * u / (n ** 3 + n ** 2))
            for dimension, unit in (("queue", 1), ("execution", 3)):
                want[job, dimension] = (n, job * 1000 + k, median(values[:k]) * unit, median(values[k:]) * unit, round(p, 9), p < 0.05)
    got = {(r.job_id, r.dimension): (r.runs, r.since_run_id, r.median_before, r.median_since, round(r.p_value, 9), r.slower)
           for r in runs.duration_shifts(table).collect()}
    assert got == want and (4, "queue") in want


@pytest.fixture(scope="module")
def reported(spark, request):
    """Each job's reports of the small table in order of time, with the metrics that failed."""
    folder = request.getfixturevalue("sf001")
    a = Analysis(InputTables(spark, folder))
    ends = {r.source_run_id: r.end_time for r in a.audited.collect()}
    failed = defaultdict(set)
    for r in a.metrics.where("NOT passed").collect():
        failed[r.source_run_id].add(r.metric_key)
    by_job = defaultdict(list)
    for r in a.reports.select("source_run_id", "source_job_id", "verdict", "severity", "score").collect():
        by_job[r.source_job_id].append((ends[r.source_run_id], r.source_run_id, r.verdict, r.severity, r.score, failed[r.source_run_id]))
    return folder, {job: sorted(rows, key=lambda r: r[:2]) for job, rows in by_job.items()}


def test_incidents_match_a_walk(spark, reported):
    folder, by_job = reported
    want = set()
    for job, rows in by_job.items():
        series = []
        for row in [*rows, None]:
            if row is not None and row[2] != "PASS":
                series.append(row)
            elif series:
                worst = max(series, key=lambda r: r[4])
                want.add((job, series[0][1], series[-1][1], len(series), series[0][0], row and row[1], row and row[0], worst[4], worst[3],
                          tuple(sorted(set().union(*(r[5] for r in series))))))
                series = []
    got = {(*tuple(r)[:-1], tuple(r.failed_metrics)) for r in jobs.quality_incidents(spark, folder).collect()}
    assert got == want and any(w[5] for w in want) and any(w[5] is None for w in want)


def test_large_periods_stay_within_the_error(spark):
    events = spark.range(60_000).selectExpr("id AS customer_id", "id % 3 AS source_run_id")
    written = spark.range(10_000, 90_000).selectExpr("id AS customer_id", "id % 2 AS source_run_id")
    listed = spark.createDataFrame([(k, 1, T0) for k in range(3)], "run_id long, job_id long, end_time timestamp")
    row = coverage.customer_coverage(coverage.summarize_runs(events, written, listed), "2026-11-01", "2026-11-02").first()
    assert row.period_start == T0.date()
    for count, exact in zip(tuple(row)[2:], (60_000, 80_000, 10_000), strict=True):
        assert abs(count - exact) <= 0.05 * 90_000


def test_jobs_without_reports(spark):
    none = spark.createDataFrame([], "source_run_id long, source_job_id long, end_time timestamp, score double, severity string, verdict string")
    metrics = spark.createDataFrame([], "source_run_id long, metric_key string, passed boolean")
    assert history.quality_incidents(none, metrics).count() == history.released_runs(none).count() == 0
