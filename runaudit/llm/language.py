"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent character n-grams (one
to three characters, words padded by a space), most frequent first. A document
gets the language whose profile its own most frequent n-grams disagree with
least: each n-gram costs the distance between its two ranks, and one that the
profile lacks costs the profile's length.

Texts are read whole. Letters are lower-cased; every other character only ends
a word. A NULL text, an empty one and one without letters are ``und`` with
score 0, as is every text when no row can be learned from. Equal distances go
to the language whose name sorts first.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runaudit.llm.common import free_name, in_tasks

UNKNOWN = "und"
PROFILE_SIZE = 300
SPACE = 32


@cache
def _letters() -> np.ndarray:
    """Lower-case letter of each code point, a space for all that are no letters."""
    out = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            low = char.lower()
            out[code] = ord(low) if len(low) == 1 else code
    return out


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, coded 21 bits a character, and their counts."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate(([SPACE], codes, [SPACE])).astype(np.int64)
    space = codes == SPACE
    keep = np.ones(len(codes), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    codes, space = codes[keep], space[keep]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = (codes[:-1] << 21) | codes[1:]
    triples = (pairs[:-1] << 21) | codes[2:]
    return np.unique(np.concatenate((codes[~space], pairs, triples[~space[1:-1]])), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties in code order."""
    if 0 < size < len(grams):
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(rows: DataFrame, text: str = "text", lang: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's ``size`` most frequent n-grams over all rows that name it.

    Tasks count the n-grams of their own rows first, so a language that holds
    most rows is still summed by n-gram. What returns to the caller is bounded:
    ``size`` numbers per language.
    """
    def make():
        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            langs, grams, counts = [], [], []
            names = np.array(batch.column(1).to_pylist(), object)
            for name in sorted(set(names)):
                found = [ngrams(t.as_py()) for t in batch.column(0).filter(pa.array(names == name))]
                codes, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                grams.append(codes)
                counts.append(np.bincount(where, np.concatenate([c for _, c in found]), len(codes)).astype(np.int64))
                langs += [name] * len(codes)
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(np.concatenate(grams)), pa.array(np.concatenate(counts))],
                ["lang", "gram", "n"])
        return count

    known = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    total = in_tasks(known, make, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in total.withColumn("r", rank).where(F.col("r") <= size).orderBy("lang", "r").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", pred: str = "lang_pred",
             score: str = "lang_score") -> DataFrame:
    """Add the nearest profile's language and a score from 0 to 1 (1: equal ranks throughout).

    All columns of ``docs`` are kept; columns already named like the two new
    ones are replaced.
    """
    names = sorted(profiles)
    size = max([len(p) for p in profiles.values()], default=0)
    known = np.unique(np.concatenate([np.zeros(0, np.int64), *[np.array(p, np.int64) for p in profiles.values()]]))
    ranks = np.full((len(known) + 1, len(names)), -1, np.int64)  # the last row: n-grams that no profile has
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def nearest(value: str | None) -> tuple[str, float]:
        own = most_frequent(*ngrams(value or ""), size)
        if not len(own) or not names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        theirs = ranks[np.where(known[at] == own, at, len(known))]
        cost = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(own))[:, None])).sum(0)
        best = int(np.argmin(cost))
        return names[best], float(1 - cost[best] / (size * len(own)))

    @F.pandas_udf("lang string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    found = free_name(docs, "found")
    return docs.withColumn(found, classify(F.col(text))).withColumn(pred, F.col(found)["lang"]) \
        .withColumn(score, F.col(found)["score"]).drop(found)
