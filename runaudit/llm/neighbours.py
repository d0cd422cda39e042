"""Approximate nearest neighbours by largest inner product: a hierarchical small-world graph per shard.

Equal vectors are one node, so groups of copies cannot wall off a graph. Nodes
are dealt to shards of bounded size. In a shard they lie in the order of their
level, highest first: each layer of the graph is then the first rows of the one
below, and the neighbours of all layers fit into one flat array per node. One
task builds a shard's graph and the index keeps it as rows of a table, so it can
be stored and searched later.

A search walks every shard's graph for blocks of queries at a time, computes the
inner products of all nodes that it ends with in double precision, and merges the
best rows of all shards. A vector gets one more component so that all vectors of
a shard have the same norm; the nearest by angle are then those with the
largest inner product.

Vectors that are NULL, zero, or hold a NULL or non-finite component take no part,
nor do rows without an id. Queries meet only vectors of their own length. Rows of
one id are one row to a search: none of them is a neighbour of that id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Nodes of a shard. Larger shards need fewer searches per query; a task holds one shard's graph.
SHARD_NODES = 8_192
#: Neighbours of a node in the upper layers; the lowest layer has twice as many.
DEGREE = 16
#: Nodes kept while looking for a new node's neighbours, and for a query's.
BUILD_BEAM, SEARCH_BEAM = 80, 200
#: Queries that walk a graph together.
BLOCK = 1_000


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int):
    """Best-first search of one layer for all queries in step: the best ``beam`` nodes of each, and their products.

    Unused places hold -1 and minus infinity. A query is done when all nodes in its beam were expanded.
    """
    n = len(queries)
    nodes, near = np.full((n, beam), -1, np.int32), np.full((n, beam), -np.inf, np.float32)
    open_ = np.zeros((n, beam), bool)
    seen = np.zeros((n, len(vectors)), bool)
    live = np.arange(n)
    nodes[:, 0], near[:, 0], open_[:, 0] = entry, np.einsum("ij,ij->i", queries, vectors[entry]), True
    seen[live, entry] = True
    while True:
        waiting = np.where(open_[live], near[live], -np.inf)
        at = waiting.argmax(1)
        busy = waiting[np.arange(len(live)), at] > -np.inf
        live, at = live[busy], at[busy]
        if not len(live):
            return nodes, near
        open_[live, at] = False
        next_ = links[nodes[live, at]]
        row, col = np.nonzero((next_ >= 0) & ~seen[live[:, None], next_])
        who, node = live[row], next_[row, col]
        seen[who, node] = True
        product = np.einsum("ij,ij->i", queries[who], vectors[node])
        better = product > near[live].min(1)[row]
        row, node, product = row[better], node[better], product[better]
        if not len(row):
            continue
        count = np.bincount(row, minlength=len(live))
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        some = np.flatnonzero(count)
        new_node, new_near = np.full((len(live), count.max()), -1, np.int32), np.full((len(live), count.max()), -np.inf, np.float32)
        new_node[row, place], new_near[row, place] = node, product
        who = live[some]
        all_near = np.concatenate((near[who], new_near[some]), 1)
        best = np.argpartition(-all_near, beam - 1, 1)[:, :beam]
        near[who] = np.take_along_axis(all_near, best, 1)
        nodes[who] = np.take_along_axis(np.concatenate((nodes[who], new_node[some]), 1), best, 1)
        open_[who] = np.take_along_axis(np.concatenate((open_[who], new_node[some] >= 0), 1), best, 1)


def spread_out(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Choose up to ``degree`` neighbours of each row's candidates that lie in different directions.

    A candidate closer to a chosen one than to the row's own node comes after all others.
    """
    order = np.argsort(-near, 1, kind="stable")
    nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
    own = vectors[nodes]
    between = np.matmul(own, own.transpose(0, 2, 1))
    closest = np.full(nodes.shape, -np.inf, np.float32)
    chosen = np.zeros(nodes.shape, bool)
    for k in range(nodes.shape[1]):
        chosen[:, k] = (nodes[:, k] >= 0) & (closest[:, k] < near[:, k])
        closest = np.where(chosen[:, k, None], np.maximum(closest, between[:, k]), closest)
    rank = np.where(nodes < 0, 2, np.where(chosen, 0, 1))
    return np.take_along_axis(nodes, np.argsort(rank, 1, kind="stable")[:, :degree], 1)


def build_layer(vectors: np.ndarray, degree: int, entry_of) -> np.ndarray:
    """Neighbours of all nodes of a layer; nodes join in growing blocks.

    ``entry_of(first, last)`` names the node at which each node of a block enters the layer.
    """
    n = len(vectors)
    links = np.full((n, degree), -1, np.int32)
    done = 0
    while done < n:
        end = min(n, done + max(32, min(done // 8, BLOCK)))
        new = np.arange(done, end)
        if done <= 2 * BUILD_BEAM:
            near = vectors[new] @ vectors[:end].T
            near[new - done, new] = -np.inf
            nodes = np.broadcast_to(np.arange(end, dtype=np.int32), near.shape)
        else:
            entry = entry_of(done, end)  # the layer above may know nodes that have not joined this one yet
            nodes, near = walk(vectors[:done], links[:done], vectors[new], np.where(entry < done, entry, 0), BUILD_BEAM)
            own = vectors[new] @ vectors[new].T
            np.fill_diagonal(own, -np.inf)
            nodes = np.concatenate((nodes, np.broadcast_to(new.astype(np.int32), own.shape)), 1)
            near = np.concatenate((near, own), 1)
        best = np.argpartition(-near, min(3 * degree, near.shape[1]) - 1, 1)[:, :3 * degree]
        near = np.take_along_axis(near, best, 1)
        nodes = np.where(near > -np.inf, np.take_along_axis(nodes, best, 1), -1)
        to = spread_out(vectors, nodes, near, degree // 2)
        links[new, :to.shape[1]] = to
        # the chosen nodes link back, and those with too many neighbours choose again
        source, target = np.repeat(new, to.shape[1]), to.ravel()
        order = np.argsort(target, kind="stable")
        source, target = source[order][target[order] >= 0], target[order][target[order] >= 0]
        node, first, count = np.unique(target, return_index=True, return_counts=True)
        if len(node):
            back = np.full((len(node), count.max()), -1, np.int32)
            back[np.repeat(np.arange(len(node)), count), np.arange(len(target)) - np.repeat(first, count)] = source
            every = np.sort(np.concatenate((links[node], back), 1), 1)
            every[:, 1:][every[:, 1:] == every[:, :-1]] = -1
            near = np.where(every >= 0, np.einsum("ij,ikj->ik", vectors[node], vectors[every]), -np.inf)
            full = (every >= 0).sum(1) > degree
            links[node[~full]] = np.take_along_axis(every, np.argsort(every < 0, 1, kind="stable")[:, :degree], 1)[~full]
            if full.any():
                links[node[full]] = spread_out(vectors, every[full], near[full], degree)
        done = end
    return links


class Graph:
    """A shard's layers over its nodes, which lie in the order of their level, highest first."""

    def __init__(self, vectors: np.ndarray, sizes: list[int], links: np.ndarray | None = None):
        raw = np.asarray(vectors, np.float64)
        self.raw, self.scale = raw, np.abs(raw).max()
        scaled = raw / self.scale  # so that no square overflows
        norm = (scaled ** 2).sum(1)
        self.vectors = np.concatenate((scaled, np.sqrt(norm.max() - norm)[:, None]), 1).astype(np.float32)
        self.sizes = sizes
        self.layers: list[np.ndarray] = [None] * len(sizes)
        for layer in reversed(range(len(sizes))):
            if links is None:
                own = self.vectors[:sizes[layer]]
                self.layers[layer] = build_layer(
                    own, DEGREE * (2 if layer == 0 else 1), lambda a, b, own=own, above=layer + 1: self._descend(own[a:b], above))
            else:
                at = 0 if layer == 0 else DEGREE * (layer + 1)
                self.layers[layer] = links[:sizes[layer], at:at + DEGREE * (2 if layer == 0 else 1)]

    def flat(self) -> np.ndarray:
        """All layers' neighbours side by side, one row per node."""
        return np.concatenate([np.pad(x, ((0, len(self.vectors) - len(x)), (0, 0)), constant_values=-1) for x in self.layers], 1)

    def _descend(self, queries: np.ndarray, above: int) -> np.ndarray:
        """The node at which each query enters the layer under ``above``."""
        at = np.zeros(len(queries), np.int64)
        for layer in reversed(range(above, len(self.sizes))):
            nodes, near = walk(self.vectors[:self.sizes[layer]], self.layers[layer], queries, at, 4)
            at = nodes[np.arange(len(nodes)), near.argmax(1)]
        return at

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes found for each query and their inner products in double precision; unused places are -1."""
        size = np.abs(queries).max(1, keepdims=True)
        turned = np.pad(queries / size, ((0, 0), (0, 1))).astype(np.float32)
        nodes, _ = walk(self.vectors, self.layers[0], turned, self._descend(turned, 1), beam)
        return nodes, np.where(nodes >= 0, np.einsum("ij,ikj->ik", queries, self.raw[nodes]), -np.inf)


def valid(v):
    """Whether a vector can be compared: finite components, not all zero."""
    return F.coalesce(F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                      & F.exists(v, lambda x: x != 0), F.lit(False))


def _tasks(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def build_index(rows: DataFrame, most: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The index: one row per distinct vector, ``(dimension, shard, slot, level, ids, vector, links)``.

    ``ids`` are the smallest ids of its rows, as many as a search for ``most``
    neighbours can use. Write the result before searching it; ids must be long.
    """
    source = rows.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("vector")) \
        .where(valid(F.col("vector")) & F.col("id").isNotNull()) \
        .withColumn("node", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))).distinct()
    first = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    nodes = source.withColumn("n", first).where(F.col("n") <= most + 1).groupBy("node") \
        .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector")) \
        .withColumn("dimension", F.size("vector"))
    shards = nodes.groupBy("dimension").agg(F.ceil(F.count("*") / SHARD_NODES).alias("shards"))
    dealt = nodes.join(shards, "dimension").select(
        "dimension", F.pmod(F.xxhash64("node", F.lit(2)), "shards").alias("shard"), "ids", "vector",
        # each level holds one in DEGREE nodes of the level below it
        F.floor(-F.log(F.pmod(F.xxhash64("node", F.lit(3)), F.lit(1 << 40)) / (1 << 40) + 2.0 ** -41)
                / float(np.log(DEGREE))).cast("int").alias("level"))

    columns = pa.schema([("dimension", pa.int32()), ("shard", pa.int64()), ("ids", pa.list_(pa.int64())),
                         ("vector", pa.list_(pa.float64())), ("level", pa.int32()), ("slot", pa.int32()), ("links", pa.list_(pa.int32()))])

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("level", "descending")])
        level = table["level"].to_numpy()
        vectors = np.array(table["vector"].to_pylist())
        graph = Graph(vectors, [int((level >= k).sum()) for k in range(level.max() + 1)])
        flat = graph.flat()
        return table.append_column("slot", pa.array(np.arange(len(level)), pa.int32())).append_column(
            "links", pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], pa.array(flat.ravel()))) \
            .cast(columns)

    # a fixed number of tasks: adaptive execution would join small shards into one, but building a graph takes long
    return dealt.repartition(_tasks(rows), "dimension", "shard").groupBy("dimension", "shard").applyInArrow(
        build, "dimension int, shard long, ids array<long>, vector array<double>, level int, slot int, links array<int>")


def best_rows(found: np.ndarray, product: np.ndarray, ids: np.ndarray, start: np.ndarray, own: np.ndarray, most: int):
    """``(query, id, score)`` of the ``most`` best rows of each query among the nodes found; ties go to smaller ids."""
    query = np.repeat(np.arange(len(found)), found.shape[1])
    node, score = found.ravel(), product.ravel()
    query, node, score = query[node >= 0], node[node >= 0], score[node >= 0]
    # the best nodes are enough: each holds at least one row, and at most one is the query's own
    order = np.lexsort((ids[start[node]], -score, query))
    query, node, score = query[order], node[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    query, node, score = (x[rank <= most] for x in (query, node, score))
    size = np.diff(start)[node]
    row = np.repeat(np.arange(len(node)), size)
    id_ = ids[start[node][row] + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)]
    query, score = query[row], score[row]
    other = id_ != own[query]
    query, id_, score = query[other], id_[other], score[other]
    order = np.lexsort((id_, -score, query))
    query, id_, score = query[order], id_[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < most
    return query[keep], id_[keep], score[keep]


def search(index: DataFrame, queries: DataFrame, most: int = 20, beam: int = SEARCH_BEAM, vec_id: str = "vec_id",
           embedding: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``most`` nearest rows of each query that the index finds.

    ``score`` is the inner product in double precision; ties go to the smaller
    id. ``index`` is a written index made for at least ``most`` neighbours. A
    task reads a shard's graph and then streams the queries past it.
    """
    asked = queries.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("vector")) \
        .where(valid(F.col("vector")) & F.col("id").isNotNull()).distinct().withColumn("dimension", F.size("vector"))
    shards = index.select("dimension", "shard").distinct()
    rows = index.select("dimension", "shard", "slot", "level", "ids", "vector", "links").unionByName(
        asked.join(shards, "dimension").select("dimension", "shard", F.lit(None).cast("int").alias("slot"), F.array("id").alias("ids"),
                                               "vector"), allowMissingColumns=True)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, graph, ids, start = None, [], None, None, None
        for batch in batches:
            keys = np.stack((batch["dimension"].to_numpy(), batch["shard"].to_numpy(), batch["slot"].is_null().to_numpy(False)))
            bounds = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(bounds, bounds[1:], strict=False):
                if a == b:
                    continue
                part, asks = batch.slice(a, b - a), bool(keys[2, a])
                if tuple(keys[:2, a]) != at:
                    at, parts, graph = tuple(keys[:2, a]), [], None
                if not asks:
                    parts.append(part)
                    continue
                if graph is None:
                    table = pa.Table.from_batches(parts).combine_chunks()
                    level, lists = table["level"].to_numpy(), table["ids"].combine_chunks()
                    graph = Graph(np.array(table["vector"].to_pylist()), [int((level >= k).sum()) for k in range(level.max() + 1)],
                                  np.array(table["links"].to_pylist(), np.int32))
                    ids, start, parts = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()))), []
                for k in range(0, b - a, BLOCK):
                    block = part.slice(k, BLOCK)
                    own, vectors = block["ids"].flatten().to_numpy(), np.array(block["vector"].to_pylist())
                    query, id_, score = best_rows(*graph.search(vectors, max(beam, most + 1)), ids, start, own, most)
                    yield pa.RecordBatch.from_pydict({"query_id": own[query], "vec_id": id_, "score": score,
                                                      "vector": block["vector"].take(pa.array(query))})

    found = rows.repartition(_tasks(rows), "dimension", "shard").sortWithinPartitions("dimension", "shard", F.col("slot").asc_nulls_last()) \
        .mapInArrow(scan, "query_id long, vec_id long, score double, vector array<double>")
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
