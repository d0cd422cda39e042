"""The five demo scenarios of the audited LTV job score 0, 15, 15, 50 and 55.

All rows here are made up for the test: one run per scenario, 200 input rows,
a source file per scenario and a model reply per run.
"""

import datetime as dt

import pytest

from runaudit.operators import quality, runs as R
from runaudit.plans.analysis import Analysis
from runaudit.schemas import INPUTS
from runaudit.sources.tables import InputTables

DAY = dt.date(2026, 12, 1)
END_MS = int(dt.datetime(2026, 12, 1, 6, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
SCENARIOS = ["normal", "stale", "incomplete", "semantic_bug", "runtime_failure"]
POLICY = 'version: "1.1.0"\nsemantics:\n  instructions:\n    - "Keep the sign of amounts."\n'
GOOD_SOURCE = "ltv = events.groupBy('customer_id').agg(F.sum('amount'))\n"
BAD_SOURCE = "ltv = events.groupBy('customer_id').agg(F.sum(F.abs('amount')))\n"


def reply(verdict):
    return (f"<SEMANTIC_VERDICT>{verdict}</SEMANTIC_VERDICT>\n<SEMANTIC_FINDING>made-up finding</SEMANTIC_FINDING>"
            "\n<DIFF></DIFF>")


@pytest.fixture(scope="module")
def tables(spark):
    listed = dt.datetime(2026, 12, 1, 7, 0, tzinfo=dt.timezone.utc)
    raw, events, requests, tasks, files, replies = [], [], [], [], [], []
    for i, sc in enumerate(SCENARIOS, start=1):
        state = "FAILED" if sc == "runtime_failure" else "SUCCESS"
        raw.append((i, 100, END_MS - 60_000, END_MS, 1, 2, 3, 4, "TERMINATED", state, None,
                    [("scenario", sc)], listed))
        day = DAY - dt.timedelta(days=2) if sc == "stale" else DAY
        for c in range(1, 101):
            events.append((c, day, "purchase", float(100 + c), i))
            events.append((c, day, "refund", -10.0 if c % 10 == 0 else 0.0, i))
        requests.append((i, 100, sc, "en", "PENDING", None, listed, listed, None))
        tasks.append((100, i, "ltv", f"/jobs/{sc}"))
        files.append((f"/jobs/{sc}", (BAD_SOURCE if sc == "semantic_bug" else GOOD_SOURCE).encode(), None, listed))
        replies.append((i, "h" * 64, reply("FAIL" if sc == "semantic_bug" else "PASS"), 10, None, listed))
    mk = lambda rows, name: spark.createDataFrame(rows, INPUTS[name])
    ev = mk(events, "customer_events")
    runs = R.normalize_runs(mk(raw, "raw_runs"))
    ltv_rows = []
    for i, sc in enumerate(SCENARIOS, start=1):
        if sc == "runtime_failure":
            continue
        out = quality.build_customer_ltv(ev.filter(f"source_run_id = {i}"), runs, absolute=(sc == "semantic_bug"))
        if sc == "incomplete":
            out = out.filter("customer_id <= 90")
        ltv_rows += [tuple(r) for r in out.collect()]
    over = {
        "raw_runs": mk(raw, "raw_runs"), "customer_events": ev, "customer_ltv": mk(ltv_rows, "customer_ltv"),
        "analysis_requests": mk(requests, "analysis_requests"), "run_tasks": mk(tasks, "run_tasks"),
        "source_files": mk(files, "source_files"), "model_replies": mk(replies, "model_replies"),
        "policy_files": mk([("/p.yml", POLICY, listed)], "policy_files"),
    }
    return InputTables(spark, "/nonexistent", overrides=over)


def test_five_scenarios(tables):
    a = Analysis(tables, now=dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc), materialize=False)
    got = {r.scenario: (r.score, r.verdict, r.severity) for r in a.reports.collect()}
    assert got == {"normal": (0.0, "PASS", "NONE"), "stale": (15.0, "WARN", "LOW"),
                   "incomplete": (15.0, "WARN", "LOW"), "semantic_bug": (50.0, "FAIL", "MEDIUM"),
                   "runtime_failure": (55.0, "FAIL", "MEDIUM")}
    wide = {r.source_run_id: r for r in a.wide.collect()}
    assert wide[1].completeness == 1.0 and wide[2].freshness_days == 2.0
    assert wide[3].completeness == 0.9 and wide[5].freshness_days == 999.0


def test_ltv_sums(tables):
    ltv = tables.customer_ltv.groupBy("scenario").sum("ltv").collect()
    assert {r.scenario: r["sum(ltv)"] for r in ltv} == {"normal": 14950.0, "stale": 14950.0,
                                                       "incomplete": 13005.0, "semantic_bug": 15150.0}
