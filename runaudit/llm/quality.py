"""Text quality by positive-unlabelled learning.

Only good texts are trusted as labels; everything else is unlabelled web text,
a mixture of good and bad. The share of good texts in that mixture (the class
prior) is estimated first, then a small neural network minimises the
non-negative unbiased risk: the loss that unlabelled texts cause as negatives,
less the part that the good ones among them account for, never below zero.

A text is described by how it is written, not by its words: shares of
character kinds and marks, of repeated and of capitalised words, word lengths
and line shapes. Whole texts are read. NULL texts and texts without words score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.llm.common import text_buffer

#: Rows of each kind, trusted and unlabelled, that a classifier is fitted on at most.
FIT_ROWS = 20_000
#: ASCII marks whose frequency is a feature each.
MARKS = np.array([c for c in range(33, 127) if not chr(c).isalnum()], np.uint8)
N_FEATURES = len(MARKS) + 12


def features(column: pa.Array) -> np.ndarray:
    """One row of writing statistics per text; a text without words is all zeros but for the last."""
    raw, start = text_buffer(column)
    out = np.zeros((len(column), N_FEATURES), np.float32)
    for k in range(len(column)):
        own = raw[start[k]:start[k + 1]]
        words = own.tobytes().split()
        if not words:
            out[k, -1] = 1
            continue
        counts = np.bincount(own, minlength=256)
        n, chars = len(words), len(own)
        size = np.fromiter(map(len, words), np.int64, n)
        out[k, :len(MARKS)] = np.sqrt(counts[MARKS] / n)
        out[k, len(MARKS):-1] = (
            counts[65:91].sum() / chars, counts[48:58].sum() / chars, counts[128:].sum() / chars,
            np.sqrt(counts[10] / n), min(size.mean(), 40) / 10, min(size.std(), 40) / 10,
            sum(map(bytes.__eq__, words, words[1:])) / n, sum(map(bytes.isupper, words)) / n,
            sum(map(bytes.istitle, words)) / n, len(set(words)) / n ** 0.9, np.log1p(n) / 10)
    return out


@dataclass
class Network:
    """One hidden layer over standardised features; ``scores`` are probabilities of a good text."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def raw(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(np.clip((x - self.mean) / self.spread, -6, 6) @ a + b) @ c + d[0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.where(x[:, -1] == 1, 0, 1 / (1 + np.exp(-np.clip(self.raw(x), -40, 40))))


@dataclass
class Committee:
    """Several networks fitted from different starts; their mean score varies less than one network's."""

    members: list[Network]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.mean([net.scores(x) for net in self.members], 0)


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from scores of held-back rows of both.

    Above any threshold the unlabelled hold at least the good texts' part of
    their mixture, so each threshold bounds the share from above; the least
    bound is taken, widened by the sampling error of both counts.
    """
    if not len(positive) or not len(unlabelled):
        return 0.5
    cuts = np.unique(np.quantile(positive, np.linspace(0, 0.95, 60)))
    p = np.array([(positive >= c).mean() for c in cuts])
    u = np.array([(unlabelled >= c).mean() for c in cuts])
    error = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(positive)) + 1 / np.sqrt(len(unlabelled)))
    best = int(np.argmin((u + error) / p))
    return float(np.clip(u[best] / p[best], 0.05, 0.98))


def fit(positive: np.ndarray, unlabelled: np.ndarray, members: int = 5) -> Committee:
    """Estimate the class prior, the median over several splits of the rows, then fit a committee to it."""
    priors = []
    for seed in range(members if len(positive) > 1 and len(unlabelled) > 1 else 0):
        rng = np.random.default_rng(seed)
        p, u = rng.permutation(positive), rng.permutation(unlabelled)
        first = fit_network(p[::2], u[::2], prior=0.5, steps=500, seed=seed)
        priors.append(class_prior(first.raw(p[1::2]), first.raw(u[1::2])))
    prior = float(np.median(priors)) if priors else 0.5
    return Committee([fit_network(positive, unlabelled, prior, seed=seed) for seed in range(members)])


def fit_network(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 12,
                steps: int = 1000, batch: int = 512, seed: int = 7) -> Network:
    """Minimise the non-negative risk with Adam."""
    rng = np.random.default_rng(seed)
    if not len(positive):  # nothing is known to be good: every text is undecided
        return Network(np.zeros(N_FEATURES), np.ones(N_FEATURES),
                       [np.zeros((N_FEATURES, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    if not len(unlabelled):
        unlabelled = positive
    everything = np.concatenate((positive, unlabelled)).astype(np.float64)
    net = Network(everything.mean(0), everything.std(0) + 1e-3, [
        rng.normal(0, N_FEATURES ** -0.5, (N_FEATURES, hidden)), np.zeros(hidden),
        rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)])
    p, u = (np.clip((x - net.mean) / net.spread, -6, 6) for x in (positive, unlabelled))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    for step in range(1, steps + 1):
        xp, xu = p[rng.integers(0, len(p), batch)], u[rng.integers(0, len(u), batch)]
        a, b, c, d = net.weights
        x = np.concatenate((xp, xu))
        h = np.tanh(x @ a + b)
        s = 1 / (1 + np.exp(-np.clip(h @ c + d[0], -40, 40)))
        sp, su = s[:batch], s[batch:]
        negative = -np.log(1 - su + 1e-9).mean() + prior * np.log(1 - sp + 1e-9).mean()
        # slopes of the logistic loss by the raw score: s - 1 as a positive, s as a negative
        as_negative = np.concatenate((-prior * sp, su)) / batch
        slope = np.concatenate((prior * (sp - 1), np.zeros(batch))) / batch + as_negative if negative >= 0 \
            else -as_negative
        back = np.outer(slope, c) * (1 - h * h)
        slopes = [x.T @ back + 1e-4 * a, back.sum(0), h.T @ slope + 1e-4 * c, np.array([slope.sum()])]
        rate = 0.01 * (1 - step / (steps + 1)) + 1e-4
        for w, g, (m, v) in zip(net.weights, slopes, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def _features_of(docs: DataFrame, text: str):
    @F.pandas_udf("array<float>")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series(list(features(pa.array(texts, pa.string()))))

    return describe(F.col(text))


def learn(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text",
          fit_rows: int = FIT_ROWS) -> Committee:
    """Fit on at most ``fit_rows`` trusted good documents and as many others of ``docs``.

    ``trusted`` holds the ids of documents known to be good. Rows are picked by
    a hash of their id, so the choice does not depend on order or partitions.
    """
    good = trusted.select(F.col(doc_id).alias("_id")).dropna().distinct().withColumn("_good", F.lit(True))
    ids = docs.select(F.col(doc_id).alias("_id")).dropna().distinct().join(good, "_id", "left")
    order = F.xxhash64("_id", F.lit("fit"))
    picked = ids.where("_good").orderBy(order).limit(fit_rows).union(
        ids.where("_good IS NULL").orderBy(order).limit(fit_rows))
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")) \
        .join(F.broadcast(picked), "_id")  # at most 2 * fit_rows ids
    found = rows.select("_good", _features_of(rows, "_text").alias("x")).toPandas()
    x = np.array(found["x"].tolist(), np.float32).reshape(-1, N_FEATURES)
    is_good = found["_good"].notna().to_numpy()
    return fit(x[is_good], x[~is_good])


def score(docs: DataFrame, net: Network | Committee, text: str = "text", out: str = "quality_score") -> DataFrame:
    """Add each whole text's probability of being good; a column named ``out`` is replaced."""
    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series(net.scores(features(pa.array(texts, pa.string()))).astype(float))

    return docs.withColumn(out, judge(F.col(text)))
