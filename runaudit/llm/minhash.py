"""Near-duplicate texts by b-bit MinHash.

A text is the set of its word shingles. Texts with equal sets form one class
and are handled once. Each class has a signature of 126 minima, of which the
two lowest bits are kept, packed into four numbers. Groups of six minima (bands)
put similar classes into shared buckets. Bit counts over two signatures,
corrected for bits that agree by chance, estimate the similarity of candidates;
those that may reach the threshold are confirmed on their full sets.

Within a bucket, candidates are not all paired. Everyone is first compared to
the bucket's hub, the class that meets most others. So a large group of copies
costs one comparison per copy.

Classes that this leaves in different components are looked up by their rarest
shingles. Two sets that reach the threshold share one of the few rarest of each,
and so early that the rest can still hold the overlap they need. So no link is
lost, and texts of a large group that are well under the threshold do not meet
(for 85 per cent, those up to about 72). Closer ones do meet, pair by pair, unless
links to a common text have joined them before. Those that meet are estimated and
confirmed like the others.

Sets are compared as 64-bit hashes. Only A to Z are lower-cased; words end at
ASCII white space. A text with fewer words than a shingle is one shingle. NULL
texts and texts without words have an empty set and no links. An id may repeat
with other texts: each text keeps its own set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.llm.common import components, in_tasks, mix, text_buffer
from runaudit.sources.store import write_part

BANDS, ROWS = 21, 6
MINIMA = BANDS * ROWS
#: Counters that tell rare shingles from common ones. Shingles may share one: that costs time, but no link.
COUNTERS = 1 << 20
#: Standard deviations by which an estimate may fall short before a pair is dropped without a look at its sets.
SLACK = 4.5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    raw, start = text_buffer(column)
    raw = np.insert(_LOWER[raw], start, 32)  # a space between texts, so that no word joins two of them
    start = start + np.arange(len(start))
    inside = ~_SPACE[raw]
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    at = np.flatnonzero(inside)
    if not len(at):
        return [np.zeros(0, np.uint64)] * len(column)
    begin = np.searchsorted(at, first)
    place = np.arange(len(at)) - np.repeat(begin, np.diff(begin, append=len(at)))
    words = mix(np.add.reduceat(mix(raw[at].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8))), begin))
    chain = words.copy()
    for k in range(1, width):  # the hash of the words from each position on
        chain[:-k] = mix(chain[:-k] * np.uint64(3) + words[k:])
    text = np.searchsorted(first, start)
    out = []
    for a, b in zip(text[:-1].tolist(), text[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(chain[a:b - width + 1]))
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)
            for word in words[a:b]:
                whole = mix(whole * np.uint64(3) + word)
            out.append(whole)
    return out


def minima(values: np.ndarray, seed: int = 11) -> np.ndarray:
    """The least value of a set under each of the hash functions."""
    rng = np.random.default_rng(seed)
    factor, shift = rng.integers(0, 1 << 63, (2, MINIMA, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(values), 2048):
        least = np.minimum(least, (values[k:k + 2048] * factor + shift).min(1))
    return least


def pack(least: np.ndarray) -> np.ndarray:
    """The two low bits of each minimum: 63 low bits in two numbers, then the higher ones in two."""
    weights = np.uint64(1) << np.arange(MINIMA // 2, dtype=np.uint64)
    return np.array([(((half >> np.uint64(bit)) & np.uint64(1)) * weights).sum()
                     for bit in (0, 1) for half in least.reshape(2, -1)]).view(np.int64)


def signature(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed signature of a set, and one key per band."""
    least = mix(minima(values))
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(3) + row)
    return pack(least), keys.view(np.int64)


def set_hash(values: np.ndarray) -> int | None:
    """The same number for equal sets; None for an empty one."""
    return int(mix(np.array([values.sum(), np.uint64(len(values))])).sum().view(np.int64)) if len(values) else None


def signatures(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """``(doc_id, n_shingles, node, packed, bands)``; ``node`` is the same for texts with equal sets."""
    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [s for k in range(0, batch.num_rows, 500) for s in shingle_sets(batch.column(1).slice(k, 500), width)]
            found = [signature(s) if len(s) else (None, None) for s in sets]
            node = list(map(set_hash, sets))
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(node, pa.int64()),
                 pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "packed", "bands"])
        return step

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return in_tasks(source, make, f"doc_id {kind}, n_shingles long, node long, packed array<long>, bands array<long>")


def own_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and set of each ``(node, text)`` whose text is that of its class, not another text of the same id."""
    nodes = batch.column(0).to_pylist()
    for k in range(0, batch.num_rows, 500):
        for at, values in enumerate(shingle_sets(batch.column(1).slice(k, 500), width), k):
            if set_hash(values) == nodes[at]:
                yield at, values


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``(node, shingles)`` of ``(node, text)``: the whole set as hashes."""
    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            own = list(own_sets(batch, width))
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([at for at, _ in own], pa.int64())),
                 pa.array([s.view(np.int64) for _, s in own], pa.list_(pa.int64()))], ["node", "shingles"])
        return step

    return in_tasks(docs.select("node", "text"), make, "node long, shingles array<long>")


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many sets of ``(node, text)`` hold the shingles of each counter: one small table, whatever the input."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, values in own_sets(batch, width):
                np.add.at(count, (values % np.uint64(COUNTERS)).astype(np.int64), 1)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count[held])], ["counter", "n"])

    counted = docs.select("node", "text").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    count = np.zeros(COUNTERS, np.int32)
    count[counted["counter"].to_numpy()] = np.minimum(counted["n"].to_numpy(), np.iinfo(np.int32).max)
    return count


def rarest(docs: DataFrame, width: int, percent: int, count: np.ndarray) -> DataFrame:
    """``(node, component, size, term, at, indexed)``: the rarest shingles of each ``(node, text, component)``.

    ``at`` is a shingle's place from the rarest on. A set reaches the threshold with a smaller one only if they
    share one of these; the smaller set's is then ``indexed``. Shingles of one set alone are left out.
    """
    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, terms, places, indexed, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)], []
            for row, values in own_sets(batch, width):
                size = len(values)
                n = count[(values % np.uint64(COUNTERS)).astype(np.int64)]
                order = np.lexsort((values, n))[:size + 1 + -size * percent // 100]
                at = np.flatnonzero(n[order] > 1)
                rows.append(np.full(len(at), row))
                terms.append(values[order[at]].view(np.int64))
                places.append(at)
                indexed.append(at < size + 1 + -2 * size * percent // (100 + percent))
                sizes.append(np.full(len(at), size))
            row = pa.array(np.concatenate(rows))
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(2).take(row), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes])),
                 pa.array(np.concatenate(terms)), pa.array(np.concatenate(places)), pa.array(np.concatenate(indexed))],
                ["node", "component", "size", "term", "at", "indexed"])
        return step

    return in_tasks(docs.select("node", "text", "component"), make,
                    "node long, component long, size long, term long, at long, indexed boolean")


def meeting(classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of classes ``(node, text, component)`` of different components whose rarest shingles allow the threshold."""
    x = write_part(rarest(classes, width, percent, shingle_counts(classes, width)), "rare-shingles")
    y = x.where("indexed").select("term", F.col("node").alias("b"), F.col("component").alias("other"),
                                  F.col("size").alias("smaller"), F.col("at").alias("place"))
    overlap = F.least(F.col("size") - F.col("at"), F.col("smaller") - F.col("place"))  # at most, if this is the first they share
    return x.join(y, "term").where(
        (F.col("component") != F.col("other")) & (F.struct("smaller", "b") < F.struct("size", "node"))
        & (F.col("smaller") * 100 >= F.col("size") * percent)
        & (overlap * (100 + percent) >= (F.col("size") + F.col("smaller")) * percent)).select(F.col("node").alias("a"), "b").distinct()


def estimate(a: str, b: str) -> Column:
    """Similarity by counted bits: two random bit pairs agree once in four."""
    differ = sum(F.bit_count(F.col(f"{a}.packed")[k].bitwiseXOR(F.col(f"{b}.packed")[k]).bitwiseOR(
        F.col(f"{a}.packed")[k + 2].bitwiseXOR(F.col(f"{b}.packed")[k + 2]))) for k in (0, 1))
    return 1 - differ * (4 / (3 * MINIMA))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: one row per row of ``docs``.

    Links join texts whose sets' intersection is at least ``percent`` per cent
    of their union. ``component_id`` is the smallest id that links reach, and
    ``kept`` marks the rows that have it as their own id.
    """
    signed = write_part(signatures(docs, doc_id, text, width), "signatures")
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.first("n_shingles").alias("size"), F.first("packed").alias("packed"),
        F.first("bands").alias("bands"))
    nodes = write_part(nodes, "classes")
    agree = 0.25 + 0.75 * percent / 100  # chance that a bit pair agrees at the threshold
    error = 4 / 3 * (agree * (1 - agree) / MINIMA) ** 0.5

    member = F.struct("node", "packed", "size")
    entries = nodes.select(F.explode("bands").alias("bucket"), member.alias("x"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    entries = write_part(entries.join(shared, "bucket"), "buckets")
    degree = write_part(entries.groupBy(F.col("x.node").alias("node")).agg(F.sum("n").alias("degree")), "degrees")
    ranked = entries.withColumn("node", F.col("x.node")).join(degree, "node")
    hubs = write_part(ranked.groupBy("bucket").agg(F.max(F.struct("degree", "x")).alias("hub"))
                      .select("bucket", F.col("hub.x").alias("y")), "hubs")

    # whether sizes and estimate allow the threshold
    likely = (F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent) \
        & (estimate("x", "y") >= percent / 100 - SLACK * error)

    def texts(of: DataFrame) -> DataFrame:
        """``of`` with a text for each class named."""
        chosen = nodes.select("node", F.col("least").alias("doc_id")).join(of, "node")
        rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        return rows.join(chosen, "doc_id").drop("doc_id")

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = write_part(pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
                           .distinct(), "candidates")
        ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        sets = write_part(full_sets(texts(ends), width), "sets")
        both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("s")), "a") \
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("t")), "b")
        common = F.size(F.array_intersect("s", "t"))
        return both.where(common * 100 >= (F.size("s") + F.size("t") - common) * percent).select("a", "b")

    to_hub = entries.join(hubs, "bucket").where("x.node <> y.node")
    links = write_part(confirmed(to_hub.where(likely)), "links")
    label = write_part(components(links), "components")
    named = entries.select("bucket", F.col("x.node").alias("node")).join(label, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    open_ = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("bucket")
    left = write_part(texts(named.join(open_, "bucket", "left_semi").select("node", "component").distinct()), "unsettled")
    across = meeting(left, width, percent).join(nodes.select(F.col("node").alias("a"), member.alias("x")), "a") \
        .join(nodes.select(F.col("node").alias("b"), member.alias("y")), "b").where(likely)
    links = write_part(links.union(confirmed(across)), "links")
    label = components(links)
    ids = nodes.select("node", "least").join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = ids.groupBy("component").agg(F.min("least").alias("component_id"))
    found = write_part(ids.join(smallest, "component").select("node", "component_id"), "members")
    return signed.select("doc_id", "n_shingles", "node").join(found, "node", "left").select(
        F.col("doc_id").alias(doc_id), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("component_id")))
