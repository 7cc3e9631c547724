"""Neighbours against brute force, on vectors made up for the test and on the test data."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from souk.llm.learned_partitions import balanced_parts, nearest_neighbours, nearest_neighbours_job, neighbour_graph
from souk.llm.texts import read


def brute(ids, vectors, k):
    scores = vectors @ vectors.T
    return {q: [(int(ids[j]), scores[i, j]) for j in np.lexsort((ids, -scores[i])) if j != i][:k]
            for i, q in enumerate(ids.tolist()) if q % 20 == 0}


def recall(got, want):
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert all([x[0] for x in sorted(rows)] == list(range(1, len(rows) + 1)) for rows in found.values())
    return np.mean([len({x[1] for x in found[q]} & {i for i, _ in rows}) / len(rows) for q, rows in want.items()])


def test_whole_table(spark):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, "sf0.1")
    table = read(spark, folder, "embeddings").toPandas()
    want = brute(table.vec_id.to_numpy(), np.stack(table.embedding).astype(float), 20)
    assert recall(nearest_neighbours_job(spark, folder).collect(), want) >= 0.9


def test_odd_rows_and_ties(spark):
    some = np.random.default_rng(0)
    good = [(i, v.tolist(), "x") for i, v in enumerate(some.normal(size=(300, 8)))]
    good += [(i, good[7][1], "x") for i in range(300, 420)]  # one vector many times
    bad = [(500, None, "x"), (520, [0.0] * 8, "x"), (540, [None] + [1.0] * 7, "x"), (560, [float("nan")] * 8, "x"),
           (580, [float("inf")] * 8, "x"), (600, [1.0], "x"), (None, [9.0] * 8, "x")]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>, part string")
    got = nearest_neighbours(table, "vec_id % 20 = 0", k=5, partitions=4, recall=1.0).collect()
    want = brute(np.arange(420), np.array([v for _, v, _ in good]), 5)
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == {(q, i, v) for q, rows in want.items() for i, (v, _) in enumerate(rows, 1)}
    assert nearest_neighbours(table.filter("vec_id >= 500"), "true", partitions=4).collect() == []
    few = nearest_neighbours(table.filter("vec_id < 3"), "vec_id = 0", partitions=4)
    assert [(r.rank, r.query_id) for r in few.collect()] == [(1, 0), (2, 0)]
    assert nearest_neighbours(table.filter(F.lit(False)), "true").collect() == []


def test_vectors_of_unequal_length(spark):
    some = np.random.default_rng(2)
    vectors = some.normal(size=(2000, 32)) * np.exp(0.6 * some.normal(size=(2000, 1)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert recall(nearest_neighbours(table, "vec_id % 20 = 0").collect(), brute(np.arange(2000), vectors, 20)) >= 0.9


def test_every_query_gets_its_number_of_rows(spark):
    some = np.random.default_rng(3)
    tight = some.normal(size=(32, 16))[np.arange(640) % 32] + 0.01 * some.normal(size=(640, 16))
    for vectors in (tight, some.normal(size=(30, 16))):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        found = nearest_neighbours(table, "true").groupBy("query_id").count().collect()
        assert len(found) == len(vectors) and {r["count"] for r in found} == {20}


def test_partitions_are_balanced_and_follow_the_graph():
    some = np.random.default_rng(1)
    centres = some.normal(size=(8, 16)) * 4
    vectors = centres[np.repeat(np.arange(8), 50)] + some.normal(size=(400, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = neighbour_graph(vectors, 10)
    part = balanced_parts(near, 8)
    assert np.ptp(np.bincount(part)) <= 3 and (part[near] == part[:, None]).mean() > 0.8
