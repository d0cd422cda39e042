"""Nearest neighbours against all products; all vectors are made up for the test."""

import numpy as np

from runaudit.llm import neighbours
from runaudit.sources.store import write_part

SCHEMA = "vec_id long, embedding array<double>"


def search(spark, rows, queries, most=5):
    index = write_part(neighbours.build_index(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS shard"), most))
    found = neighbours.search(index, spark.createDataFrame(queries, SCHEMA), most)
    return [tuple(r) for r in found.orderBy("query_id", "rank").collect()]


def nearest(rows, query_id, vector, most):
    best = sorted((-float(np.dot(vector, v)), k) for k, v in rows if k != query_id and len(v) == len(vector))
    return [(query_id, rank, k, -s) for rank, (s, k) in enumerate(best[:most], 1)]


def test_recall_over_several_shards(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.concatenate((rng.normal(size=(2_500, 16)), rng.normal(size=16) + 0.01 * rng.normal(size=(500, 16))))
    vectors *= rng.uniform(0.5, 2, (len(vectors), 1))  # norms differ: the product is no cosine
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    monkeypatch.setattr(neighbours, "SHARD_NODES", 900)
    found = search(spark, rows, rows[::40], 10)
    exact = {row[:1] + row[2:3] for k, v in rows[::40] for row in nearest(rows, k, v, 10)}
    assert len(found) == 750
    assert len(exact & {r[:1] + r[2:3] for r in found}) >= 0.97 * len(exact)
    for query_id, _, vec_id, score in found[:50]:
        assert abs(score - np.dot(vectors[query_id], vectors[vec_id])) < 1e-12


def test_copies_ties_and_odd_vectors(spark):
    rows = [(k, [1.0, 0.0]) for k in range(3, 40)] + [(50, [0.0, 1.0]), (51, [0.0, -1.0]), (52, [2.0, 0.0]), (53, [1.0, 0.0, 0.0]),
                                                     (60, [1e200, 1.0])]
    odd = [(70, None), (71, [0.0, 0.0]), (72, [1.0, None]), (73, [1.0, float("nan")]), (74, [float("inf"), 0.0]), (None, [1.0, 0.0]), (75, [])]
    queries = [rows[4], rows[-4], rows[-2], *odd]
    expected = [r for k, v in queries[:3] for r in nearest(rows, k, v, 5)]
    assert search(spark, [*rows, *odd, rows[0]], queries) == sorted(expected)


def test_empty_tables(spark):
    assert search(spark, [], [(1, [1.0])]) == []
    assert search(spark, [(1, [1.0])], []) == []
    assert search(spark, [(1, [1.0])], [(1, [1.0])]) == []
