"""Run-history queries against direct Python computations."""

import hashlib
import math
import statistics

import pytest

from runaudit.plans import jobs


def _median(xs):
    return statistics.median(xs) if xs else None


def _exact_rank_ok(values, got, q, tol):
    values = sorted(values)
    n = len(values)
    if got not in values:
        return False
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    target = q * n
    return lo - tol * n - 1 <= target <= hi + tol * n


def test_duration_baselines_do_not_depend_on_chunking(spark, sf001):
    from runaudit.operators import runs as R
    from runaudit.sources.tables import InputTables
    runs = R.normalize_runs(InputTables(spark, sf001).raw_runs, extended=True)
    whole = {(r.run_id, r.dimension): tuple(r) for r in R.duration_baselines(runs).collect()}
    chunked = {(r.run_id, r.dimension): tuple(r) for r in R.duration_baselines(runs, chunk=21).collect()}
    assert whole == chunked
