"""The text operators applied to the tables of a folder, each over all its rows."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.llm import (alignment, decontamination, html_text, language, licences, minhash, neighbours, pieces, prefixes, quality,
                          toxicity, vectors, warc)
from runaudit.llm.common import remainder, table
from runaudit.session import ensure_checkpoint_dir
from runaudit.sources.store import write_part

#: Names of the SentencePiece model file and of the byte-level vocabulary in the tokenizer folder.
MODEL_FILE = "piece_bpe_32k.model"
BYTE_FILE = "byte_bpe_50k.json"


def _held_out(modulus: int, value: int):
    """Rows kept from learning; those without an id are, too."""
    return F.coalesce(remainder("doc_id", modulus) == value, F.lit(True))


def learn_quality(spark: SparkSession, folder: str, docs: DataFrame) -> quality.Committee:
    """A quality classifier from the good documents that ``labels`` names, without the held-out quarter."""
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return quality.learn(docs.where(~_held_out(4, 2)), good)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from 0 to 1; 0.7 and more counts as good."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, learn_quality(spark, folder, docs), out="score")
    return scored.select("doc_id", _held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from 0 to 1; learned without the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.learn(docs.where(~_held_out(5, 0)).join(labels, "doc_id"))
    return toxicity.score(docs, model, out="score").select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more."""
    return vectors.near_vectors(table(spark, folder, "embeddings"), cosine=0.95)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside benchmark passages of ten words, and the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.match(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract(pages, out="text").select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, indexed, and read back by way of the index."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    kind = pages.schema["page_id"].dataType
    place = f"{ensure_checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(pages, f"{place}/archives")
    index = warc.write_index(f"{place}/archives", f"{place}/index", spark)
    return warc.read_records(index, payload=False).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with profiles learned without the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language.learn_profiles(docs.where(~_held_out(3, 1)))
    return language.identify(docs.drop("lang"), profiles, score="score").select(
        "doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as digests.

    ``tokenizers`` is the folder of the model file; by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    model = pieces.read_model(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/{MODEL_FILE}")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pieces.encode_and_decode(docs, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents that share at least 85 per cent of their three-word shingles."""
    return minhash.near_duplicates(table(spark, folder, "documents"), percent=85, width=3)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: all that match, and the best one."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return licences.scan(docs).select("doc_id", F.get("licences", F.lit(0))["licence"].alias("licence"),
                                      F.get("licences", F.lit(0))["dice"].alias("dice"), "licences")


def shared_openings(turns: DataFrame, group: int = 100, openings: int = 6) -> tuple[DataFrame, DataFrame]:
    """Conversations that take over the opening turns of another one; returns their turns and their ids.

    In each ``group`` of consecutive ids, conversation ``c`` starts with the
    first ``h`` turns of the group's first conversation (none where it is
    missing), followed by its own turns after its first ``h``; ``h`` is crc32 of
    ``c`` modulo ``openings``.
    """
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("n"))
    heads = sizes.select(F.col("conv_id").alias("head"), F.col("n").alias("head_n"))
    plan = write_part(sizes.withColumn("h", remainder("conv_id", openings)).withColumn("head", F.col("conv_id") - F.col("conv_id") % group)
                      .join(heads, "head", "left").select(
                          "conv_id", "head", "h", F.least("h", F.coalesce("head_n", F.lit(0))).alias("taken")), "openings")
    opening = turns.where(F.col("position") < openings).withColumnRenamed("conv_id", "head").join(
        plan, "head").where("position <= taken").select("conv_id", "position", "a", "b", "chars")
    own = turns.join(plan, "conv_id").where("position > h").select(
        "conv_id", (F.col("position") - F.col("h") + F.col("taken")).alias("position"), "a", "b", "chars")
    return opening.union(own), plan.select("conv_id")


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes of the prefix tree of all conversations, each starting with its group's opening turns."""
    rebuilt, ids = shared_openings(write_part(prefixes.turns_of(table(spark, folder, "conversations")), "turns"))
    return prefixes.prefix_tree(write_part(rebuilt, "rebuilt-turns"), ids)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth of them."""
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding")
    index = write_part(neighbours.build_index(rows, most=20), "vector-graphs")
    return neighbours.search(index, rows.where("vec_id % 20 = 0"), most=20)


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how usual their links are in all documents."""
    place = tokenizers or os.environ["TOKENIZER_DIR"]
    byte_model, piece_model = (pieces.read_model(spark, f"{place}/{name}") for name in (BYTE_FILE, MODEL_FILE))
    aligned = write_part(alignment.align(table(spark, folder, "documents").select("doc_id", "text"), byte_model, piece_model), "aligned")
    return alignment.score_links(aligned, alignment.piece_count(piece_model))
