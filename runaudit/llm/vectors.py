"""Near-duplicate vectors by collision-counting projections.

Vectors are projected onto many random lines. Along a line, a vector's window
reaches a fixed distance to both sides, and another vector in it is a
collision. Vectors close in angle collide on most lines; the least count that
still lets nearly all pairs at the threshold pass follows from the binomial
distribution. Pairs that reach it are verified by cosine in double precision.

To find the pairs worth counting, the sorted lines are cut into stretches, and
vectors that lie in the same stretches on a set of lines share a cell. Several
such sets (tables) bring together all but about one in a hundred pairs at the
threshold, and more of closer ones. A cell with many vectors is split into
tiles, so no task holds more than two tiles' rows, however large a group of
copies is. Equal vectors are one class and are compared once.

Vectors that are NULL, zero, or hold a NULL or non-finite component have no
links. Only vectors of the same length are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.llm.common import components, in_tasks
from runaudit.sources.store import write_part

TABLES, LINES = 16, 8
COUNTED = 32
TILE = 1_024
#: Rows that a task compares at a time, besides those of one tile.
UNIT = 8_000


def lines(dimension: int) -> np.ndarray:
    """Random unit lines for vectors of one length, the same in every task."""
    drawn = np.random.default_rng(dimension).normal(size=(dimension, TABLES * LINES))
    return drawn / np.linalg.norm(drawn, axis=0)


def spread(cosine: float, dimension: int) -> float:
    """Standard deviation of the distance between two such unit vectors along a line."""
    return float(np.sqrt(2 * (1 - cosine) / dimension))


def least_count(counted: int = COUNTED, inside: float = 0.9545) -> int:
    """Collisions that all but about one in a million pairs at the threshold reach (windows of two deviations)."""
    return int(counted * inside - 5 * np.sqrt(counted * inside * (1 - inside)))


def cells(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """The cell of each unit vector in every table."""
    dimension = vectors.shape[1]
    width = 5 * spread(cosine, dimension)
    shift = np.random.default_rng(dimension + 1).random(TABLES * LINES)
    stretch = np.floor(vectors @ lines(dimension) / width + shift).astype(np.int64)
    weights = np.random.default_rng(3).integers(1, 1 << 40, LINES) * 2 + 1
    return (stretch.reshape(len(vectors), TABLES, LINES) * weights).sum(2)


def _unit(vectors: list) -> np.ndarray:
    matrix = np.array(vectors, np.float64)
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)  # so that no square overflows
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def linked(vectors: np.ndarray, cell: np.ndarray, table: int, cosine: float, split: int | None = None):
    """Index pairs of a tile at or above ``cosine``, if ``table`` is the first that unites them.

    With ``split``, only pairs of one row before it and one from it on.
    """
    half = 2 * spread(cosine, vectors.shape[1])
    along = (vectors @ lines(vectors.shape[1])[:, ::TABLES * LINES // COUNTED]).astype(np.float32)
    left, right = (along, along) if split is None else (along[:split], along[split:])
    count = np.zeros((len(left), len(right)), np.uint8)
    for k in range(COUNTED):
        count += np.abs(left[:, k, None] - right[None, :, k]) <= half
    a, b = np.nonzero(count >= least_count())
    if split is None:
        a, b = a[a < b], b[a < b]
    else:
        b = b + split
    first = (cell[a] == cell[b]).argmax(1) == table if len(a) else np.zeros(0, bool)
    a, b = a[first], b[first]
    close = np.concatenate([np.einsum("ij,ij->i", vectors[a[k:k + 50_000]], vectors[b[k:k + 50_000]]) >= cosine
                            for k in range(0, len(a), 50_000)] or [np.zeros(0, bool)])
    return a[close], b[close]


def near_vectors(rows: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: one row per row of ``rows``.

    ``n_links`` counts the other vectors at or above ``cosine``,
    ``component_id`` is the smallest id that links reach.
    """
    v = F.col(embedding)
    valid = F.coalesce(F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                       & F.exists(v, lambda x: x != 0), F.lit(False))
    source = rows.select(F.col(vec_id).alias("id"), v.alias("v"), valid.alias("valid"),
                         F.when(valid, F.struct(F.xxhash64(v), F.xxhash64(F.lit(1), v))).alias("node"))
    classes = write_part(source.where("valid").groupBy("node").agg(
        F.min("id").alias("least"), F.count("*").alias("n"), F.first("v").alias("v"))
        .select(F.xxhash64("node").alias("k"), "node", "least", "n", "v"), "vector-classes")

    def locate():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found: list = [None] * batch.num_rows
            vectors = batch.column(2).to_pylist()
            size = np.array(list(map(len, vectors)))
            for dimension in np.unique(size):
                own = np.flatnonzero(size == dimension)
                for at, cell in zip(own, cells(_unit([vectors[k] for k in own]), cosine), strict=True):
                    found[at] = cell
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], ["k", "n", "v", "cells"])
        return step

    kind = classes.schema["v"].dataType.simpleString()
    located = write_part(in_tasks(classes.select("k", "n", "v"), locate, f"k long, n long, v {kind}, cells array<long>"), "cells")
    placed = located.select("k", F.posexplode("cells").alias("t", "cell"), F.size("v").alias("d")) \
        .select("k", "t", F.xxhash64("t", "cell", "d").alias("bucket"))
    full = placed.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1")
    placed = write_part(placed.join(full, "bucket"), "cell-members")
    parts = F.ceil(F.col("held") / TILE).cast("int")
    tiles = placed.withColumn("part", F.pmod(F.xxhash64("k", F.lit(5)), parts).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))) \
        .select("k", "t", "bucket", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    units = max(1, placed.count() // UNIT)
    work = tiles.join(located, "k").withColumn("unit", F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(units)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, low, high), tile in rows.groupby(["bucket", "low", "high"], sort=False):
            tile = tile.sort_values("part")
            split = None if low == high else int((tile["part"] == low).sum())
            if len(tile) < 2 or split in (0, len(tile)):
                continue
            keys, n = tile["k"].to_numpy(), tile["n"].to_numpy()
            a, b = linked(_unit(tile["v"].tolist()), np.array(tile["cells"].tolist()), int(tile["t"].iloc[0]), cosine, split)
            if not len(a):
                continue
            count = np.bincount(a, n[b], len(tile)) + np.bincount(b, n[a], len(tile))
            label = np.arange(len(tile))
            while True:  # links of the tile's own components: one for each vector but the first
                least = label.copy()
                np.minimum.at(least, a, label[b])
                np.minimum.at(least, b, label[a])
                if (least == label).all():
                    break
                label = least
            own = np.flatnonzero(count)
            out.append(pd.DataFrame({"k": keys[own], "links": count[own].astype(np.int64), "to": keys[label[own]]}))
        return pd.concat(out) if out else pd.DataFrame({"k": [], "links": [], "to": []}).astype("int64")

    found = write_part(work.groupBy("unit").applyInPandas(compare, "k long, links long, to long"), "vector-links")
    label = components(found.select(F.col("k").alias("a"), F.col("to").alias("b")))
    named = classes.join(found.groupBy("k").agg(F.sum("links").alias("links")), "k", "left") \
        .join(label.withColumnRenamed("node", "k"), "k", "left").withColumn("component", F.coalesce("component", "k"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    result = write_part(named.join(smallest, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id"), "vector-members")
    return source.select("id", "node").join(result, "node", "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").cast("long").alias("component_id")) \
        .withColumn("kept", F.col(vec_id).eqNullSafe(F.col("component_id")))
