"""Batch model calls: one call per prompt, failures kept as data, stored replies reused."""

import datetime as dt

from pyspark.sql import functions as F

from runaudit.operators import model


class FlakyClient:
    """Made-up client for the test: fails on prompts containing 'boom', answers '' to 'quiet'."""

    def complete(self, prompt, max_tokens):
        if "boom" in prompt:
            raise RuntimeError("model unavailable")
        if "quiet" in prompt:
            return ""
        return f"<SEMANTIC_VERDICT>PASS</SEMANTIC_VERDICT> {len(prompt)}"


def now():
    return F.lit(dt.datetime(2027, 1, 1)).cast("timestamp")


def test_judge_runs_fail_open_and_skip_stored(spark):
    prompts = spark.createDataFrame([(1, "{\"a\": 1}"), (2, "boom"), (3, "quiet"), (4, "{\"b\": 2}")],
                                    "source_run_id long, prompt string")
    stored = spark.createDataFrame([(4, "", None, 1, None, dt.datetime(2026, 1, 1))],
                                   "source_run_id long, reply string, prompt_hash string, latency_ms long, "
                                   "error string, replied_at timestamp")
    stored = stored.withColumn("prompt_hash", F.sha2(F.lit("{\"b\": 2}"), 256))
    got = {r.source_run_id: r for r in model.judge_runs(prompts, FlakyClient, now(), partitions=2,
                                                         stored=stored).collect()}
    assert set(got) == {1, 2, 3}
    assert got[2].reply is None and got[2].error == "model unavailable"
    assert got[3].reply == "" and got[3].error is None
    assert got[1].reply.startswith("<SEMANTIC_VERDICT>PASS") and got[1].latency_ms >= 0


def test_answers_treat_empty_as_error(spark):
    prompts = spark.createDataFrame([(10, "hello"), (11, "quiet"), (12, "boom")], "conv_id long, prompt string")
    got = {r.conv_id: r for r in model.answer_questions(prompts, FlakyClient, now(), partitions=2).collect()}
    assert got[10].answer and got[10].error is None
    assert got[11].answer is None and got[11].error == "empty answer"
    assert got[12].answer is None and got[12].error == "model unavailable"
