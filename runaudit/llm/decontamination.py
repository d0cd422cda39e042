"""Benchmark passages in documents, through a positional inverted index.

The index stores where each word of the benchmark stands in the documents:
``(term, doc, position)``. A benchmark item is looked for by its windows of
consecutive words. For each window the two rarest of its terms are taken, by
their postings; their lists, moved back by the terms' offsets in the window,
must meet in the same start position. What meets is compared word by word with
the document, so matches are exact. ``near`` answers proximity queries from the
same index.

Words are runs of digits, letters and all characters beyond ASCII; only A to Z
are lower-cased. NULL texts have no words. A window that several items share
counts for each. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.llm.common import free_name
from runaudit.sources.store import write_part

WINDOW = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def index_terms(text: Column) -> Column:
    """The same words with all letters in lower case, which is faster and merges no two positions."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("Σ"), F.lit("σ"))  # else its lower case depends on what follows
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def windows(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``(item_id, phrase, terms)``: each window's words and its index terms; a short item is one window."""
    both = items.select(F.col(item_id).alias("item_id"), words(F.col(text)).alias("words"),
                        index_terms(F.col(text)).alias("terms")).where(F.size("words") > 0)
    starts = both.select("*", F.explode(F.sequence(F.lit(1), F.greatest(
        F.size("words") - window + 1, F.lit(1)))).alias("start"))
    return starts.select("item_id", F.slice("words", F.col("start"), window).alias("phrase"),
                         F.slice("terms", F.col("start"), window).alias("terms"))


def build_index(docs: DataFrame, vocabulary: DataFrame, doc: str, text: str) -> DataFrame:
    """Postings ``(term, doc, position)`` of the vocabulary's terms over all documents, stored."""
    tokens = docs.select(F.col(doc).alias("doc"), F.posexplode(index_terms(F.col(text))).alias("position", "term"))
    return write_part(tokens.join(vocabulary, "term").select("term", "doc", "position"), "postings")


def rarest_terms(phrases: DataFrame, index: DataFrame, n: int = 2) -> DataFrame:
    """``(phrase_id, term, offset, need)``: each phrase's ``n`` terms with the shortest lists.

    Phrases with a term that no document has are left out.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    placed = phrases.select("phrase_id", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    ranked = placed.join(counts, "term").groupBy("phrase_id").agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("n", "offset", "term"))).alias("ranked"))
    chosen = ranked.where(F.size("ranked") == F.col("size")).withColumn("ranked", F.slice("ranked", 1, n))
    return chosen.select("phrase_id", F.size("ranked").alias("need"), F.explode("ranked").alias("r")) \
        .select("phrase_id", "need", "r.term", "r.offset")


def match(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
          item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add what each document shares with the benchmark; all its columns are kept.

    Adds ``n_words``, ``n_hit`` (words inside an occurring window), ``items``
    (ids of items with one, sorted as strings) and ``contaminated``.
    """
    key = F.xxhash64(F.coalesce(F.col(text), F.lit("")), F.length(F.coalesce(F.col(text), F.lit(""))))
    own, hit, names = (free_name(docs, name) for name in ("text_key", "hit_words", "item_names"))
    keyed = docs.withColumn(own, key)  # equal texts share one result
    found_windows = write_part(windows(items, item_id, item_text, window).withColumn(
        "phrase_id", F.xxhash64("phrase")), "windows")
    phrases = write_part(found_windows.groupBy("phrase_id").agg(
        F.first("phrase").alias("phrase"), F.first("terms").alias("terms")), "phrases")
    vocabulary = write_part(phrases.select(F.explode("terms").alias("term")).distinct(), "vocabulary")
    index = build_index(keyed.select(own, text), vocabulary, own, text)
    anchors = write_part(rarest_terms(phrases, index), "anchors")
    met = index.join(anchors, "term") \
        .select("doc", "phrase_id", "need", (F.col("position") - F.col("offset")).alias("start"), "offset").distinct() \
        .groupBy("doc", "phrase_id", "start").agg(F.count("*").alias("n"), F.first("need").alias("need")) \
        .where("n = need AND start >= 0")
    places = write_part(met.select("doc", "phrase_id", "start"), "places")
    texts = keyed.join(places.select(F.col("doc").alias(own)).distinct(), own, "left_semi") \
        .dropDuplicates([own]).select(F.col(own).alias("doc"), words(F.col(text)).alias("words"))
    grouped = places.join(phrases.select("phrase_id", "phrase"), "phrase_id").groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", F.size("phrase").alias("size"), "phrase_id", "phrase"))).alias("places"))
    exact = grouped.join(texts, "doc").select("doc", F.filter(
        "places", lambda p: F.slice(F.col("words"), p["start"] + 1, p["size"]) == p["phrase"]).alias("places"))
    exact = write_part(exact.where(F.size("places") > 0).select("doc", F.transform(
        "places", lambda p: F.struct(p["start"].alias("start"), p["size"].alias("size"),
                                     p["phrase_id"].alias("phrase_id"))).alias("places")), "exact")
    covered = F.aggregate("places", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda seen, p: F.struct(
        (seen["n"] + F.greatest(F.lit(0), p["start"] + p["size"] - F.greatest(p["start"], seen["end"]))).alias("n"),
        F.greatest(seen["end"], p["start"] + p["size"]).alias("end")), lambda seen: seen["n"])
    named = exact.select("doc", F.explode(F.array_distinct("places.phrase_id")).alias("phrase_id")) \
        .join(found_windows.select("phrase_id", F.col("item_id").cast("string").alias("item")).distinct(), "phrase_id") \
        .groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items"))
    hits = write_part(exact.select("doc", covered.alias("n_hit")).join(named, "doc", "left")
                      .toDF(own, hit, names), "hits")
    rest = [c for c in docs.columns if c not in ("n_words", "n_hit", "items", "contaminated")]
    return keyed.join(hits, own, "left").select(
        *[F.col(c) for c in rest], F.size(index_terms(F.col(text))).cast("long").alias("n_words"),
        F.coalesce(hit, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(names, F.array().cast("array<string>")).alias("items"), F.col(hit).isNotNull().alias("contaminated"))


def near(index: DataFrame, pairs: DataFrame, within: int) -> DataFrame:
    """Occurrences of term pairs ``(a, b)`` at most ``within`` words apart: ``(a, b, doc, at_a, at_b)``.

    Positions are joined by stretches of ``within`` words, so a document with
    many occurrences of both compares neighbours only.
    """
    stretch = F.floor(F.col("position") / within)
    first = index.join(pairs.withColumnRenamed("a", "term"), "term").select(
        F.col("term").alias("a"), "b", "doc", F.col("position").alias("at_a"),
        F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
    second = index.select(F.col("term").alias("b"), "doc", F.col("position").alias("at_b"), stretch.alias("stretch"))
    return first.join(second, ["b", "doc", "stretch"]).where(F.abs(F.col("at_a") - F.col("at_b")) <= within) \
        .where("at_a <> at_b").select("a", "b", "doc", "at_a", "at_b")
