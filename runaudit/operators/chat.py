"""Questions about a report: open questions, prior turns and run-scoped prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runaudit.functions.text import strip_ws, truncate

MAX_QUESTION_CHARS = 2_000
HISTORY_TURNS = 6
CHAT_ROLES = ["user", "assistant"]


def distinct_turns(turns: DataFrame) -> DataFrame:
    """Repeated rows of a turn (same conversation and turn number) count once."""
    return turns.dropDuplicates(["conv_id", "turn"])


def open_questions(turns: DataFrame) -> DataFrame:
    """The last turn of each conversation, when it is a user's question."""
    last = turns.groupBy("conv_id").agg(F.max_by(F.struct("turn", "role", "content", "source_run_id", "locale"),
                                                  F.col("turn")).alias("t"))
    return (last.select("conv_id", "t.*").filter(F.col("role") == "user")
            .select("conv_id", "turn", "content", "source_run_id", "locale"))


def chat_history(turns: DataFrame, questions: DataFrame, n: int = HISTORY_TURNS) -> DataFrame:
    """Turns sent with each question: the ``n`` before it, then only user and
    assistant turns (a system or tool turn still uses up a slot)."""
    prior = (turns.join(questions.select("conv_id", F.col("turn").alias("_q")), "conv_id")
             .filter(F.col("turn") < F.col("_q")))
    w = Window.partitionBy("conv_id").orderBy(F.desc("turn"))
    return (prior.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
            .filter(F.col("role").isin(*CHAT_ROLES))
            .select("conv_id", "turn", "role",
                    F.coalesce(truncate(F.col("content"), MAX_QUESTION_CHARS), F.lit("")).alias("content")))


def chat_prompts(questions: DataFrame, history: DataFrame, reports: DataFrame) -> DataFrame:
    """Validate each open question and gather what its prompt may carry."""
    question = strip_ws(F.coalesce(F.col("content"), F.lit("")))
    counts = history.groupBy("conv_id").agg(F.count("*").cast("int").alias("history_turns"))
    rep = reports.select("source_run_id", F.col("verdict").alias("report_verdict"),
                         F.col("score").alias("report_score"), F.lit(True).alias("_has_report"))
    joined = (questions.withColumn("question", question)
              .join(counts, "conv_id", "left").join(rep, "source_run_id", "left"))
    reason = (F.when(F.col("question") == "", "empty")
              .when(F.length("question") > MAX_QUESTION_CHARS, "too_long")
              .when(F.col("_has_report").isNull(), "no_report"))
    language = F.when(F.coalesce(F.col("locale") == "ko", F.lit(False)), "Korean").otherwise("English")
    return joined.select("conv_id", "source_run_id", "question", reason.alias("reject_reason"),
                         language.alias("answer_language"),
                         F.coalesce("history_turns", F.lit(0)).alias("history_turns"),
                         "report_verdict", "report_score")


def answer_prompts(prompts: DataFrame, history: DataFrame, detail: DataFrame) -> DataFrame:
    """Prompt text for every valid question: that run's report, metrics,
    visible evidence, diff and policy text, the prior turns and the question.
    Source snapshots are never included."""
    turns = history.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "content"))).alias("history"))
    ok = prompts.filter(F.col("reject_reason").isNull())
    joined = ok.join(turns, "conv_id", "left").join(detail, "source_run_id", "left")
    body = F.to_json(F.struct(
        F.col("answer_language"),
        F.struct("source_run_id", "source_job_id", "scenario", "summary", "verdict", "severity", "score", "policy_version",
                 "policy_hash", "policy_snapshot", "metrics", "evidence", "suggested_diff").alias("report"),
        F.coalesce("history", F.array()).alias("history"),
        F.col("question")))
    instruction = F.concat(F.lit("Answer in "), F.col("answer_language"),
                           F.lit(" using only the report below. Say so when it does not contain the answer.\n"))
    return joined.select("conv_id", "source_run_id", F.concat(instruction, body).alias("prompt"))
