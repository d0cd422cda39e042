"""Helpers shared by the text operators: whole-table steps, words, link components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.sources.store import write_part


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it: for a helper column beside a caller's own."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def remainder(id_column: str, modulus: int):
    """crc32 of an id's decimal text, modulo ``modulus``; NULL for a NULL id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % modulus


def in_tasks(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Run one Arrow function over every batch; ``make`` builds it once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            if batch.num_rows:
                yield step(batch)

    return df.mapInArrow(run, schema)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one array, and each row's start (NULL rows are empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    start = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[start[0]:start[-1]], start - start[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)``: one row ``(node, component)`` per linked node.

    ``component`` is the smallest node reachable. Large-star and small-star
    steps alternate: each replaces a node's links by links to its smallest
    neighbour, so the links end as stars around the component's smallest node.
    Every step is a grouped minimum and a join; nothing is gathered per
    component. Self links and NULL ends are ignored.
    """
    def step(links: DataFrame, small: bool) -> DataFrame:
        both = links if small else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # written, so that the join below shuffles both sides itself and can split a node with many links
        least = write_part(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
        moved = both.join(least, "a").where("true" if small else "b > a").select(F.col("b").alias("x"), F.col("m"))
        if small:
            moved = moved.union(least.select(F.col("a").alias("x"), "m"))
        return moved.where("x <> m").distinct().select(F.col("x").alias("a"), F.col("m").alias("b"))

    def summary(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.crc32(
            F.concat_ws(",", "a", "b").cast("binary")))).first())

    links = write_part(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = summary(links)
    while before[0]:
        links = write_part(step(step(links, small=False), small=True), "links")
        after = summary(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
