"""Toxicity by a bidirectional gated recurrent network over overlapping windows.

Each word enters the network as two kinds of evidence learned from labelled
texts: that of the word itself, and that of its character sequences, which
also speaks for words never seen before. A window of words runs through one
gated recurrent layer in both directions, attention pools the states, and a
logistic unit scores the window. All windows of a whole text are scored, half
of each shared with the next; the text gets its highest window's score.

Labels belong to whole texts, though only a few of their words may be toxic.
So training repeats two steps: find each text's highest windows, then fit the
network to those. NULL texts and texts without words have no window; they get
the score of an empty window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.llm.common import mix, text_buffer

#: Labelled texts of each class that the network is fitted on at most.
FIT_ROWS = 1_000
WINDOW, STEP, HIDDEN, INPUTS = 32, 16, 8, 3
BUCKETS = 1 << 18

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Tokens:
    """Words of many texts in one row: hashed words, hashed character sequences, and where each starts."""

    words: np.ndarray
    grams: np.ndarray
    gram_start: np.ndarray  # first character sequence of each word
    text_start: np.ndarray  # first word of each text, and the end of the last


def tokenize(column: pa.Array) -> Tokens:
    raw, start = text_buffer(pc.utf8_lower(column.cast(pa.large_string())))
    raw = np.where(_WORD[raw], raw, 32).astype(np.uint8)
    raw = np.insert(raw, start, 32)  # a space between texts, so that no word joins two of them
    start = start + np.arange(len(start))
    raw = np.concatenate((raw, np.full(4, 32, np.uint8)))
    inside = raw != 32
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    at = np.flatnonzero(inside)
    gram_start = np.searchsorted(at, first)
    # five characters from the one before each letter: the first of a word starts with a space
    codes = np.zeros(len(at), np.uint64)
    open_ = np.ones(len(at), bool)
    for k in range(5):
        char = raw[at + (k - 1)]
        if k > 1:
            open_ &= char != 32
        codes = (codes << np.uint64(8)) | np.where(open_, char, 0).astype(np.uint64)
    place = np.arange(len(at)) - np.repeat(gram_start, np.diff(gram_start, append=len(at)))
    letters = mix(raw[at].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)))
    words = np.add.reduceat(letters, gram_start) if len(first) else np.zeros(0, np.uint64)
    bucket = lambda h: (mix(h) >> np.uint64(46)).astype(np.int32)
    return Tokens(bucket(words), bucket(codes), gram_start, np.searchsorted(first, start))


def tokenize_all(texts: list[str | None], at_once: int = 200) -> Tokens:
    """The same for a list of texts, a few at a time, since the letters' hashes take much more room than the words'."""
    parts = [tokenize(pa.array(texts[k:k + at_once], pa.string())) for k in range(0, len(texts), at_once)]
    words = np.cumsum([0, *(len(p.words) for p in parts)])
    grams = np.cumsum([0, *(len(p.grams) for p in parts)])
    return Tokens(np.concatenate([p.words for p in parts]), np.concatenate([p.grams for p in parts]),
                  np.concatenate([p.gram_start + n for p, n in zip(parts, grams[:-1], strict=True)]),
                  np.concatenate([*(p.text_start[:-1] + n for p, n in zip(parts, words[:-1], strict=True)), words[-1:]]))


def evidence(keys: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log odds of a toxic text for each bucket, drawn towards none where few texts hold it."""
    pairs = np.unique(keys.astype(np.int64) * len(toxic) + texts)
    key, label = pairs // len(toxic), toxic[pairs % len(toxic)]
    bad = np.bincount(key[label], minlength=BUCKETS)
    good = np.bincount(key[~label], minlength=BUCKETS)
    share = np.clip(toxic.mean(), 0.01, 0.99)
    p = (bad + 3 * share) / (bad + good + 3)
    return (np.log(p / (1 - p)) - np.log(share / (1 - share))).astype(np.float32)


def inputs(tokens: Tokens, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Per word: its own evidence, and the highest and the mean of its character sequences."""
    if not len(tokens.words):
        return np.zeros((0, INPUTS), np.float32)
    own = tables[1][tokens.grams]
    size = np.diff(tokens.gram_start, append=len(own))
    return np.stack((tables[0][tokens.words], np.maximum.reduceat(own, tokens.gram_start),
                     np.add.reduceat(own, tokens.gram_start) / size), 1).astype(np.float32)


def windows(text_start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of every window; a text without words has an empty one."""
    size = np.diff(text_start)
    count = np.maximum(1, -(-(size - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(size)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return text_start[text] + nth * STEP, np.minimum(WINDOW, size[text] - nth * STEP), text


def gather(x: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of windows as (step, window, input), and which steps hold a word."""
    step = np.arange(WINDOW)[:, None]
    mask = step < length
    if not len(x):
        return np.zeros((WINDOW, len(first), INPUTS), np.float32), mask
    return x[np.minimum(first + step, len(x) - 1)] * mask[..., None], mask


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Weights and both passes; the leading axis of most weights is the direction."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.weights = [draw(2, INPUTS, 3 * HIDDEN), np.zeros((2, 1, 3 * HIDDEN), np.float32),
                        draw(2, HIDDEN, 3 * HIDDEN), draw(2 * HIDDEN), draw(2 * HIDDEN), np.full(1, -1, np.float32)]

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Scores (log odds) of windows; with ``keep`` also what the backward pass needs."""
        w, b, u, attend, out, bias = self.weights
        n = x.shape[1]
        h, states, kept = np.zeros((2, n, HIDDEN), np.float32), np.empty((2, WINDOW, n, HIDDEN), np.float32), []
        for t in range(WINDOW):
            at = (t, WINDOW - 1 - t)
            xt, mt = np.stack([x[k] for k in at]), np.stack([mask[k] for k in at])[..., None]
            own, past = xt @ w + b, h @ u
            gates = _sigmoid(own[..., :2 * HIDDEN] + past[..., :2 * HIDDEN])
            z, r = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(own[..., 2 * HIDDEN:] + r * past[..., 2 * HIDDEN:])
            if keep:
                kept.append((xt, mt, h, z, r, new, past[..., 2 * HIDDEN:]))
            h = (new + z * (h - new)) * mt
            states[0, at[0]], states[1, at[1]] = h
        states = np.concatenate((states[0], states[1]), -1)
        weight = np.where(mask, np.exp(np.clip(states @ attend, -30, 30)), 0)
        weight /= weight.sum(0) + 1e-9
        pooled = (weight[..., None] * states).sum(0)
        score = pooled @ out + bias[0]
        return (score, states, weight, pooled, kept) if keep else score

    def slopes(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean logistic loss by every weight."""
        w, b, u, attend, out, bias = self.weights
        score, states, weight, pooled, kept = self.forward(x, mask, keep=True)
        d_score = (_sigmoid(score) - labels) / len(labels)
        d_pooled = np.outer(d_score, out)
        toward = (states * d_pooled).sum(-1)
        d_attend = weight * (toward - (weight * toward).sum(0))
        d_states = weight[..., None] * d_pooled + d_attend[..., None] * attend
        g_w, g_b, g_u = np.zeros_like(w), np.zeros_like(b), np.zeros_like(u)
        dh = np.zeros((2, x.shape[1], HIDDEN), np.float32)
        for t in reversed(range(WINDOW)):
            xt, mt, h, z, r, new, past = kept[t]
            dh = (dh + np.stack((d_states[t, :, :HIDDEN], d_states[WINDOW - 1 - t, :, HIDDEN:]))) * mt
            d_new = dh * (1 - z) * (1 - new * new)
            d_own = np.concatenate((dh * (h - new) * z * (1 - z), d_new * past * r * (1 - r), d_new), -1)
            d_past = np.concatenate((d_own[..., :2 * HIDDEN], d_new * r), -1)
            g_w += xt.transpose(0, 2, 1) @ d_own
            g_b += d_own.sum(1, keepdims=True)
            g_u += h.transpose(0, 2, 1) @ d_past
            dh = dh * z + d_past @ u.transpose(0, 2, 1)
        return [g_w, g_b, g_u, (d_attend[..., None] * states).sum((0, 1)), pooled.T @ d_score, d_score.sum(keepdims=True)]


@dataclass
class Model:
    tables: tuple[np.ndarray, np.ndarray]
    network: Network

    def scores(self, column: pa.Array) -> np.ndarray:
        """The highest window score of each text, as a probability."""
        tokens = tokenize(column)
        x = inputs(tokens, self.tables)
        first, length, text = windows(tokens.text_start)
        raw = np.concatenate([self.network.forward(*gather(x, first[k:k + 4096], length[k:k + 4096]))
                              for k in range(0, len(first), 4096)] or [np.zeros(0)])
        best = np.maximum.reduceat(raw, np.searchsorted(text, np.arange(len(column)))) if len(column) else raw
        return _sigmoid(best.astype(float))


def fit(texts: list[str | None], toxic: np.ndarray, rounds: int = 8, seed: int = 5) -> Model:
    """Fit on labelled texts; without both classes every text scores the network's start value."""
    toxic = np.asarray(toxic, bool)
    network = Network(seed)
    if toxic.all() or not toxic.any():
        return Model((np.zeros(BUCKETS, np.float32),) * 2, network)
    rng = np.random.default_rng(seed)
    tokens = tokenize_all(texts)
    word_text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(tokens.text_start))
    gram_text = np.repeat(word_text, np.diff(tokens.gram_start, append=len(tokens.grams)))

    def tables(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = np.cumsum(chosen) - 1
        w, g = chosen[word_text], chosen[gram_text]
        return (evidence(tokens.words[w], names[word_text[w]], toxic[chosen]),
                evidence(tokens.grams[g], names[gram_text[g]], toxic[chosen]))

    # a text's own words must not vouch for its label: each half is described by the other half's evidence
    half = rng.permutation(len(texts)) % 2 == 0
    x = np.where(half[word_text][:, None], inputs(tokens, tables(~half)), inputs(tokens, tables(half)))
    first, length, text = windows(tokens.text_start)
    reach = np.concatenate((np.zeros((1, INPUTS)), np.cumsum(np.maximum(x, 0) ** 2, 0)))
    score = (reach[first + np.maximum(length, 0)] - reach[first]).sum(1)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights]
    step = 0
    for turn in range(rounds):
        order = np.lexsort((-score, text))
        place = np.arange(len(text)) - np.searchsorted(text, text)  # 0: the text's highest window
        chosen = order[(place == 0) | ~toxic[text[order]] & ((place == 1) | (rng.random(len(text)) < 0.05))]
        for _ in range(4):
            chosen = rng.permutation(chosen)
            for at in range(0, len(chosen), 256):
                own = chosen[at:at + 256]
                found = network.slopes(*gather(x, first[own], length[own]), toxic[text[own]].astype(np.float32))
                step += 1
                for w, g, (m, v) in zip(network.weights, found, moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= 0.01 * (1 - turn / rounds) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
        score = np.concatenate([network.forward(*gather(x, first[k:k + 4096], length[k:k + 4096]))
                                for k in range(0, len(first), 4096)])
    return Model(tables(np.ones(len(texts), bool)), network)


def learn(labelled: DataFrame, text: str = "text", toxic: str = "toxic", doc_id: str = "doc_id",
          fit_rows: int = FIT_ROWS) -> Model:
    """Fit on at most ``fit_rows`` whole texts of each class, picked by a hash of their id."""
    rows = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(toxic).alias("toxic")) \
        .where("toxic IS NOT NULL")
    order = F.xxhash64("id", F.lit("fit"))
    chosen = [rows.where(F.col("toxic") == k).select("id").distinct().orderBy(order).limit(fit_rows) for k in (0, 1)]
    found = rows.join(F.broadcast(chosen[0].union(chosen[1])), "id", "left_semi").orderBy("id").toPandas()
    return fit(found["text"].tolist(), found["toxic"].to_numpy() == 1)


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add each whole text's toxicity from 0 to 1; a column named ``out`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.string())
        return pd.Series(np.concatenate([shared.value.scores(column[k:k + 250]) for k in range(0, len(column), 250)]))

    return docs.withColumn(out, judge(F.col(text)))
