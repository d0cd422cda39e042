"""Watcher cursors, and the full cycle stopped after each write; extra rows are made up for the tests."""

import datetime as dt
from runaudit.plans import jobs
from runaudit.schemas import INPUTS
from runaudit.sources.store import TableStore

T0 = dt.datetime(2026, 11, 1, 12)


def test_stored_cursors_never_move_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = lambda *pairs: spark.createDataFrame([(job, T0, run, T0, "OK") for job, run in pairs],
                                                "job_id long, last_end_time timestamp, last_run_id long, last_checked_at timestamp, status string")
    for step in (rows((1, 5), (2, 5)), rows((1, 4), (3, 1)), rows((2, 6))):
        jobs._store_cursors(store, step)
    assert {r.job_id: r.last_run_id for r in store.read("watcher_state").collect()} == {1: 5, 2: 6, 3: 1}


class Stopped(Exception):
    pass


def tables(spark, folder):
    store = jobs.store_for(spark, folder)
    keys = {"analysis_requests": ["source_run_id", "status"], "watcher_state": ["job_id", "last_run_id"],
            "run_reports": ["report_id", "score"], "quality_metrics": ["source_run_id", "metric_key"],
            "source_snapshots": ["source_run_id", "task_key", "source_path"], "llm_invocations": ["source_run_id", "status"]}
    return {name: sorted(tuple(r) for r in store.read(name).select(*columns).collect()) for name, columns in keys.items()}


def test_a_stopped_cycle_is_repeated_without_duplicates(spark, sf0001, tmp_path, monkeypatch):
    write = TableStore.write
    try:
        spark.conf.set("runaudit.store.dir", str(tmp_path / "whole"))
        first = {r.source_run_id: tuple(r) for r in jobs.audit_cycle(spark, sf0001).collect()}
        whole = tables(spark, sf0001)
        assert first and not any(status == "PENDING" and run in first for run, status in whole["analysis_requests"])
        assert jobs.audit_cycle(spark, sf0001, carry_state=True).count() == 0

        spark.conf.set("runaudit.store.dir", str(tmp_path / "stopped"))
        stops = 0
        for allowed in range(1, 8):
            left = allowed

            def stopping(*args, **kwargs):
                nonlocal left
                if left == 0:
                    raise Stopped
                left -= 1
                return write(*args, **kwargs)

            monkeypatch.setattr(TableStore, "write", stopping)
            try:
                jobs.audit_cycle(spark, sf0001, carry_state=True)
            except Stopped:
                stops += 1
        assert stops == 6 and tables(spark, sf0001) == whole
    finally:
        spark.conf.unset("runaudit.store.dir")


def test_unjudged_runs_go_to_the_model_once(spark, sf0001, tmp_path):
    from tests.test_reruns import Counting

    calls = tmp_path / "calls"
    calls.mkdir()
    spark.conf.set("runaudit.store.dir", str(tmp_path / "store"))
    try:
        judged = jobs.InputTables(spark, sf0001).model_replies.select("source_run_id")
        for _ in range(2):
            done = jobs.audit_cycle(spark, sf0001, client_factory=lambda: Counting(calls))
            unjudged = done.join(judged, "source_run_id", "left_anti").count()
            assert unjudged == len(list(calls.iterdir())) > 0
    finally:
        spark.conf.unset("runaudit.store.dir")


