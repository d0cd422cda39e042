"""Batch calls to a caller-supplied language model.

Calls are costly and not repeatable, so each prompt is hashed, prompts that
already have a stored reply are skipped by an anti join, and the caller
stores the replies once (Spark may re-run a task on retry, so delivery is at
least once). Calls run in ``mapInPandas`` with one client per partition; the
number of partitions bounds the number of concurrent calls.

A client is any object with ``complete(prompt: str, max_tokens: int) -> str``
made by a picklable ``client_factory()``. A failed call is recorded with its
error and never fails the job.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


CALL_SCHEMA = "key long, prompt_hash string, reply string, latency_ms long, error string"


def _call_partition(client_factory: Callable, max_tokens: int, empty_is_error: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            replies, latencies, errors = [], [], []
            for prompt in batch["prompt"]:
                start = time.monotonic()
                try:
                    text = client.complete(prompt, max_tokens)
                    error = None
                    if empty_is_error and not text:
                        error, text = "empty answer", None
                except Exception as exc:  # a failed call is data, not a job failure
                    text, error = None, str(exc)
                latencies.append(int((time.monotonic() - start) * 1000))
                replies.append(text)
                errors.append(error)
            yield pd.DataFrame({"key": batch["key"], "prompt_hash": batch["prompt_hash"], "reply": replies,
                                "latency_ms": latencies, "error": errors})
    return run


def call_model(prompts: DataFrame, client_factory: Callable, max_tokens: int, partitions: int | None = None,
               empty_is_error: bool = False) -> DataFrame:
    """One call per row of ``prompts`` (columns ``key`` and ``prompt``), in as many tasks as a shuffle has by default."""
    hashed = prompts.select("key", "prompt", F.sha2("prompt", 256).alias("prompt_hash"))
    tasks = partitions or int(prompts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return hashed.repartition(tasks).mapInPandas(
        _call_partition(client_factory, max_tokens, empty_is_error), CALL_SCHEMA)


def _unanswered(prompts: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    """Prompts without a stored reply to the same key and text."""
    if stored is None:
        return prompts
    done = stored.select(F.col(key).alias("key"), "prompt_hash")
    return prompts.withColumn("prompt_hash", F.sha2("prompt", 256)).join(done, ["key", "prompt_hash"], "left_anti").drop("prompt_hash")


def judge_runs(prompts: DataFrame, client_factory: Callable, now, max_tokens: int = 1600,
               partitions: int | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Send each run's judging prompt once; returns rows shaped like ``model_replies``.

    ``prompts`` has ``source_run_id`` and ``prompt`` (text). Runs whose
    current prompt already has a stored reply (same run and prompt hash) are
    not called again.
    """
    todo = _unanswered(prompts.select(F.col("source_run_id").alias("key"), "prompt"), stored, "source_run_id")
    calls = call_model(todo, client_factory, max_tokens, partitions)
    return calls.select(F.col("key").alias("source_run_id"), "prompt_hash", "reply", "latency_ms", "error",
                        now.alias("replied_at"))


def answer_questions(prompts: DataFrame, client_factory: Callable, now, max_tokens: int = 700,
                     partitions: int | None = None, stored: DataFrame | None = None) -> DataFrame:
    """One call per valid chat question without a stored answer to the same prompt; an empty answer is an error."""
    todo = _unanswered(prompts.select(F.col("conv_id").alias("key"), "prompt"), stored, "conv_id")
    calls = call_model(todo, client_factory, max_tokens, partitions, empty_is_error=True)
    return calls.select(F.col("key").alias("conv_id"), "prompt_hash", F.col("reply").alias("answer"), "latency_ms", "error",
                        now.alias("answered_at"))
