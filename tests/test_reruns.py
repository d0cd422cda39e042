"""Reruns and second deliveries keep what earlier runs stored; all rows are made up for the tests."""

import datetime as dt
import os

from runaudit.operators import model, policy, quality, runs
from runaudit.plans import jobs
from runaudit.schemas import INPUTS

T0 = dt.datetime(2026, 11, 1, 12)


def test_later_requests_are_stored_and_completed(spark, sf0001, tmp_path):
    spark.conf.set("runaudit.store.dir", str(tmp_path))
    try:
        store = jobs.store_for(spark, sf0001)
        requests = jobs.InputTables(spark, sf0001).analysis_requests
        store.overwrite("analysis_requests", requests.limit(5))  # as an earlier run left it
        done = jobs.analyze_requests(spark, sf0001).count()
        stored = store.read("analysis_requests")
        assert stored.count() == requests.count() and stored.where("status = 'COMPLETED'").count() >= done
        jobs.watcher_tick(spark, sf0001)
        assert store.read("analysis_requests").where("status = 'COMPLETED'").count() >= done
    finally:
        spark.conf.unset("runaudit.store.dir")


class Counting:
    """Answers every prompt and leaves one file per call in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def complete(self, prompt, max_tokens):
        import uuid

        (self.folder / uuid.uuid4().hex).touch()
        return "<SEMANTIC_VERDICT>PASS</SEMANTIC_VERDICT>"


def test_the_model_is_called_once_per_run(spark, sf0001, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    spark.conf.set("runaudit.store.dir", str(tmp_path / "store"))
    try:
        for _ in range(2):
            replies = jobs.judge_runs(spark, sf0001, client_factory=lambda: Counting(calls))
            assert replies.count() == replies.select("source_run_id").distinct().count() == len(list(calls.iterdir()))
    finally:
        spark.conf.unset("runaudit.store.dir")


def test_each_question_is_asked_once(spark, sf0001, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    spark.conf.set("runaudit.store.dir", str(tmp_path / "store"))
    try:
        valid = jobs.chat_prompts(spark, sf0001).where("reject_reason IS NULL").count()
        for _ in range(2):
            answers = jobs.report_chat_answers(spark, sf0001, client_factory=lambda: Counting(calls))
            assert answers.count() == answers.where("answer IS NOT NULL").count() == valid == len(list(calls.iterdir())) > 0
    finally:
        spark.conf.unset("runaudit.store.dir")


def test_call_errors_are_stored_whole(spark):
    class Failing:
        def complete(self, prompt, max_tokens):
            raise ValueError("x" * 5_000)

    prompts = spark.createDataFrame([(1, "p")], "key long, prompt string")
    assert len(model.call_model(prompts, Failing, 10).first()["error"]) == 5_000


def test_every_policy_rule_is_read(spark):
    text = ("version: 1.10  # text, not a number\nsemantics:\n  instructions:\n    - first\n    # a comment\n\n"
            "    - 'it''s second'\n    - \"third: \\\"quoted\\\"\"\n    - >-\n      folded\n      fourth\n")
    files = spark.createDataFrame([("a", text, T0), ("b", "{ not: [yaml", T0), ("c", None, T0)], INPUTS["policy_files"])
    found = {r.policy_path: (r.policy_version, r.semantic_instructions) for r in policy.policy_versions(files).collect()}
    assert found == {"a": ("1.10", ["first", "it's second", 'third: "quoted"', "folded fourth"]), "b": (None, []), "c": (None, [])}


def test_timeline_takes_each_field_from_the_latest_poll_that_knows_it(spark):
    poll = lambda minute, result, end: (1, 2, 1_000, end, None, None, None, None, "TERMINATED", result, None, None,
                                        T0 + dt.timedelta(minutes=minute))
    raw = spark.createDataFrame([poll(0, "SUCCESS", 61_000), poll(2, None, None)], INPUTS["raw_runs"])
    hour = spark.createDataFrame([(1, 2, T0, T0 + dt.timedelta(minutes=5), None), (3, 2, T0, T0, None)], INPUTS["run_periods"])
    found = {r.run_id: r for r in runs.rollup_run_timeline(hour, raw).collect()}
    assert found[1][2:] == (T0, dt.datetime(1970, 1, 1, 0, 1, 1), "SUCCESS", 1, True)
    assert found[3][2:] == (T0, None, None, 1, False)  # still going on


def test_sketch_counts_small_runs_exactly(spark):
    events = spark.range(1, 101).selectExpr("id AS source_run_id", "explode(sequence(1L, id)) AS customer_id") \
        .union(spark.sql("SELECT 0L, CAST(NULL AS BIGINT)"))
    assert all(r.approx_keys == r.source_run_id for r in quality.approx_input_customers(events).collect())


def test_verdicts_are_compared_with_the_written_signs(spark):
    """Run 1 counts a refund as revenue, run 2 nets it, run 3 wrote NaN, run 4 failed, run 5 wrote nothing."""
    events = spark.createDataFrame([(run, 9, amount) for run in range(1, 6) for amount in (10.0, -4.0)]
                                   + [(1, None, 5.0)], "source_run_id long, customer_id long, amount double")
    ltv = spark.createDataFrame([(1, 9, 14.0), (1, None, 5.0), (2, 9, 6.0), (3, 9, float("nan")), (4, 9, 14.0)],
                                "source_run_id long, customer_id long, ltv double")
    gate = spark.createDataFrame([(1, "SUCCESS", "PASS"), (2, "SUCCESS", "FAIL"), (3, "SUCCESS", None),
                                  (4, "FAILED", "FAIL"), (5, "SUCCESS", "PASS")],
                                 "source_run_id long, result_state string, semantic_verdict string")
    found = {tuple(r) for r in quality.judge_accuracy(events, ltv, gate).collect()}
    assert found == {(1, 1, 1, "PASS", "missed"), (2, 1, 0, "FAIL", "false_alarm"), (3, 1, 0, None, "undecided")}


def test_parts_are_removed_and_logs_appended(spark, tmp_path):
    from runaudit.sources.store import TableStore, remove_parts, write_part

    part = write_part(spark.range(3))
    folder = part.inputFiles()[0].rsplit("/", 2)[0].removeprefix("file://")
    assert os.path.exists(folder)
    remove_parts(spark)
    assert not os.path.exists(folder) and write_part(spark.range(2)).count() == 2
    store = TableStore(spark, str(tmp_path), {"log": "id long"}, append_only=("log",))
    for last in (3, 5):
        store.insert_if_absent("log", spark.range(last), ["id"])
    assert [spark.read.parquet(f"{tmp_path}/log/{v}").count() for v in store.versions("log")] == [3, 2]
