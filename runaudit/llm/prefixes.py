"""Prefix tree of conversations from vertical bitmaps.

A conversation is a row of turns; those that start with the same turns share a
node for each of them. Conversations are dealt to shards. A shard indexes
(position, turn) to the bitmap of its conversations that have this turn there.
From a node's bitmap, the tree is walked depth first: the bitmap is intersected
with the postings of its members' next turns, which yields its children, the
number of their members, and the conversations that end there. Shards are then
merged node by node.

Only hashes of turns are moved between tasks, never their texts. A node is known
by 128 bits, the XOR of the hashes of its (position, turn) pairs. Conversations
are cut into stretches of turns, so a very long one is spread over many rows and
no bitmap index grows with it.

A subtree's sums count each node once. Every node belongs to its smallest member;
the nodes of one conversation are a stretch of its own path, so their sum reaches
each node above by way of that conversation's membership.

NULL roles and texts are empty. Rows without a conversation id belong to no
conversation. Turns are ordered by their number, NULL first; turns of one number
are ordered by their hash, the same in each run, and repeated turns stay.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runaudit.llm.common import in_tasks
from runaudit.sources.store import write_part

#: Turns of a conversation that one shard looks at, and conversations of a shard.
STRETCH, SHARD = 64, 1_024

MEMBERS = "x long, y long, parent_x long, parent_y long, depth long, chars long, members array<long>, ended array<long>"
NODE = ["x", "y", "depth"]


def turns_of(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(conv_id, position, a, b, chars)``: each turn's place from 1, two hashes of role and text, and the text's length.

    A conversation's turns are numbered range by range, so one that holds most rows fills many tasks.
    """
    content = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    hashed = write_part(rows.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.xxhash64(*content).alias("a"),
        F.xxhash64(F.lit(1), *content).alias("b"), F.char_length(content[1]).cast("long").alias("chars")), "turn-hashes")
    ranged = write_part(hashed.repartitionByRange(F.col("conv_id"), F.col("turn").asc_nulls_first(), "a", "b")
                        .withColumn("range", F.spark_partition_id()), "turn-ranges")
    within = Window.partitionBy("conv_id", "range").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offset = ranged.groupBy("conv_id", "range").agg(F.count("*").alias("n")) \
        .select("conv_id", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return ranged.withColumn("place", F.row_number().over(within)).join(offset, ["conv_id", "range"]) \
        .select("conv_id", (F.col("offset") + F.col("place")).alias("position"), "a", "b", "chars")


def shard_nodes(start: list[tuple], paths: list[list[tuple]], final: list[bool], ids: list[int], depth: int) -> Iterator[tuple]:
    """Nodes of one shard below its starting nodes, depth first; at depth 0 also the root.

    ``start`` names the node that each conversation has reached at ``depth``,
    ``paths`` its turns from there as ``(x, y, chars)``, ``final`` whether it
    ends with them.
    """
    postings: dict[tuple, int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    roots: dict[tuple, int] = defaultdict(int)
    for row, path in enumerate(paths):
        bit = 1 << row
        roots[start[row]] |= bit
        for position, turn in enumerate(path, depth):
            postings[position, turn] |= bit
        if final[row]:
            ended[depth + len(path)] |= bit

    def named(bits: int) -> list[int]:
        out = []
        while bits:
            low = bits & -bits
            out.append(ids[low.bit_length() - 1])
            bits ^= low
        return out

    stack = [(node, depth, members) for node, members in roots.items()]
    if depth == 0:
        every = (1 << len(ids)) - 1
        yield 0, 0, None, None, 0, 0, named(every), named(ended[0])
    while stack:
        (x, y), at, members = stack.pop()
        rest = members & ~ended[at]
        while rest:
            path = paths[(rest & -rest).bit_length() - 1]
            if at - depth == len(path):  # the next stretch goes on from here
                break
            turn = path[at - depth]
            child = rest & postings[at, turn]
            rest ^= child
            node = x ^ turn[0], y ^ turn[1]
            yield *node, x, y, at + 1, turn[2], named(child), named(child & ended[at + 1])
            stack.append((node, at + 1, child))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ended conversations, comma-joined in ascending order; a task streams the sorted lists."""
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = ",".join(map(str, ids)).encode()
                if key == node:
                    digest.update(b"," + text)
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(text)
            yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, digest.hexdigest()), strict=True))], schema)

    names = [*NODE, "ends_sha256"]
    schema = pa.schema([*[(c, pa.int64()) for c in NODE], ("ends_sha256", pa.string())])
    return ends.select(*NODE, "ended").repartition(*NODE).sortWithinPartitions(*NODE, F.col("ended")[0]) \
        .mapInArrow(stream, "x long, y long, depth long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node: conversations that start with the same turns.

    ``turns`` has the columns of ``turns_of``; ``conversations`` holds every
    ``conv_id`` once, also those without turns. Columns: ``conv_id`` (the
    smallest member), ``depth``, ``parent_conv_id`` (the parent's smallest
    member, NULL at the root), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes of the subtree), ``saved_tokens`` (code points that a cache
    of shared prefixes saves within the subtree) and ``ends_sha256``. Without
    conversations there is no node.
    """
    hashed = turns.select("conv_id", "position", F.xxhash64("position", "a", "b").alias("x"),
                          F.xxhash64("b", "position", "a").alias("y"), "chars")
    stretches = hashed.groupBy("conv_id", F.expr(f"(position - 1) div {STRETCH}").alias("stretch")).agg(
        F.sort_array(F.collect_list(F.struct("position", "x", "y", "chars"))).alias("path"),
        F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    whole = Window.partitionBy("conv_id").orderBy("stretch")
    before = whole.rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        "stretch", "conv_id", F.coalesce(F.bit_xor("x").over(before), F.lit(0)).alias("start_x"),
        F.coalesce(F.bit_xor("y").over(before), F.lit(0)).alias("start_y"),
        F.lead("stretch").over(whole).isNull().alias("final"), *[F.col(f"path.{c}").alias(c) for c in ("x", "y", "chars")])
    none = F.array().cast("array<long>")
    stretches = write_part(stretches.unionByName(conversations.join(turns, "conv_id", "left_anti").select(
        F.lit(0).cast("long").alias("stretch"), "conv_id", F.lit(0).cast("long").alias("start_x"), F.lit(0).cast("long").alias("start_y"),
        F.lit(True).alias("final"), none.alias("x"), none.alias("y"), none.alias("chars"))), "stretches")

    def walk():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            stretch, ids, start_x, start_y, final, *path = (c.to_pylist() for c in batch.columns)
            paths = [list(zip(*p, strict=True)) for p in zip(*path, strict=True)]
            start, found, at = list(zip(start_x, start_y, strict=True)), [], 0
            while at < len(ids):
                end = at + 1
                while end < min(at + SHARD, len(ids)) and stretch[end] == stretch[at]:
                    end += 1
                found += shard_nodes(start[at:end], paths[at:end], final[at:end], ids[at:end], stretch[at] * STRETCH)
                at = end
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)
        return step

    names = [c.split()[0] for c in MEMBERS.split(", ")]
    types = [pa.int64()] * 6 + [pa.list_(pa.int64())] * 2
    by_shard = write_part(in_tasks(stretches.repartitionByRange("stretch", "conv_id").sortWithinPartitions("stretch", "conv_id"),
                                   walk, MEMBERS), "shard-nodes")
    nodes = write_part(by_shard.groupBy(*NODE).agg(
        F.min(F.col("members")[0]).alias("conv_id"), F.sum(F.size("members")).alias("n_convs"), F.max("chars").alias("chars"),
        F.max("parent_x").alias("parent_x"), F.max("parent_y").alias("parent_y")), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_x").alias("x"), F.col("parent_y").alias("y"), (F.col("depth") - 1).alias("depth")) \
        .agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))) \
        .withColumn("leaf", (F.col("n_children") == 0).cast("long")) \
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    nodes = write_part(nodes.withColumn("leaves", F.sum("leaf").over(below)).withColumn("saved", F.sum("saved").over(below)), "node-sums")
    # each conversation carries the sum of its own nodes to all nodes above them
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("leaves").alias("own_leaves"), F.max("saved").alias("own_saved"))
    above = by_shard.select(*NODE, F.explode("members").alias("conv_id")).join(own, "conv_id").where("top > depth") \
        .groupBy(*NODE).agg(F.sum("own_leaves").alias("more_leaves"), F.sum("own_saved").alias("more_saved"))
    ends = _digests(by_shard.where(F.size("ended") > 0))
    parents = nodes.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, NODE, "left").join(ends, NODE, "left").join(parents, ["parent_x", "parent_y", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
