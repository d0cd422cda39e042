"""From raw documents to tokens for training.

Each stage takes the documents that the stage before it kept and returns those
that it keeps, with the same columns; the last one returns token ids. ``run``
writes every stage's rows to shared storage and reads them again, so a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.llm import decontamination, language, minhash, pieces, quality
from runaudit.llm.common import free_name, table
from runaudit.llm.queries import MODEL_FILE, learn_quality
from runaudit.sources.store import write_part


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: NULL, empty, or without letters."""
    pred, score = free_name(docs, "pred"), free_name(docs, "score")
    found = language.identify(docs, language.learn_profiles(docs), pred=pred, score=score)
    return found.where(F.col(pred) != language.UNKNOWN).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores under 0.7."""
    score = free_name(docs, "score")
    return quality.score(docs, learn_quality(spark, folder, docs), out=score).where(F.col(score) >= 0.7).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (80 per cent of five-word shingles), that with the smallest id.

    Ids may be NULL or repeat: rows are told apart by id and text, and a known id comes before NULL. Documents
    without words are near no other and stay.
    """
    row = free_name(docs, "row")
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    keyed = docs.where(has_words).withColumn(row, F.struct(
        F.col("doc_id").isNull().alias("unknown"), "doc_id", F.xxhash64("text").alias("text_hash")))
    kept = minhash.near_duplicates(keyed, percent=80, width=5, doc_id=row).where("kept").select(row)
    return keyed.join(kept.distinct(), row, "left_semi").dropDuplicates([row]).select(*docs.columns) \
        .union(docs.where(~has_words))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.match(docs, table(spark, folder, "benchmark")).where("NOT contaminated").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    model = pieces.read_model(spark, f"{os.environ['TOKENIZER_DIR']}/{MODEL_FILE}")
    return pieces.encode_and_decode(docs, model).select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_to_text"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near-duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; one row of tokens per kept document."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_part(stage(spark, docs, sf_dir), name)
    return docs
