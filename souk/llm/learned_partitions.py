"""Approximate nearest neighbours by inner product, with partitions learned from a neighbour graph.

A bounded sample of the vectors gives a graph of nearest neighbours. Cutting it into equal
halves again and again, each time along its slowest mode of diffusion, gives balanced
partitions that cut few neighbours apart. One small classifier learns to tell a row's
partition and places every row. Another learns which partitions hold a query's neighbours
and routes each query to the several most probable ones, where exact scores decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.texts import read

BLOCK = 8192  # rows of one partition that are compared at once


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """For each row the positions of its ``k`` other rows with the greatest inner product."""
    near = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1024):
        scores = vectors[at:at + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        near[at:at + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return near


def balanced_parts(near: np.ndarray, parts: int, rounds: int = 60) -> np.ndarray:
    """A partition for each node of the graph; ``parts`` is a power of two, and sizes differ by one at most a cut."""
    n, k = near.shape
    source, target = np.repeat(np.arange(n), k), near.ravel()
    label = np.zeros(n, np.int64)
    start = np.random.default_rng(0).normal(size=n)
    for _ in range(parts.bit_length() - 1):
        inside = label[source] == label[target]
        a, b = source[inside], target[inside]
        degree = np.bincount(a, minlength=n) + np.bincount(b, minlength=n) + 1.0
        size = np.maximum(np.bincount(label), 1)
        x = start
        for _ in range(rounds):
            x = (x + np.bincount(a, x[b], n) + np.bincount(b, x[a], n)) / degree
            x = x - (np.bincount(label, x) / size)[label]
            x = x / np.sqrt(np.bincount(label, x * x) / size + 1e-300)[label]
        order = np.lexsort((x, label))
        place = np.empty(n, np.int64)
        place[order] = np.arange(n) - np.repeat(np.cumsum(size) - size, size)
        label = 2 * label + (place >= (size[label] + 1) // 2)
    return label


@dataclass
class Network:
    """One hidden layer, and from it a score for each partition."""

    hidden: np.ndarray
    out: np.ndarray

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return self._inner(inputs) @ self.out

    def _inner(self, inputs: np.ndarray) -> np.ndarray:
        inner = np.maximum(inputs @ self.hidden, 0)
        return np.hstack([inner, inputs, np.ones((len(inputs), 1), np.float32)])


def fit_network(inputs: np.ndarray, wanted: np.ndarray, hidden: int = 256, rounds: int = 300) -> Network:
    """Learn to give each row of ``inputs`` its shares of the partitions in ``wanted``."""
    some = np.random.default_rng(1)
    network = Network(some.normal(size=(inputs.shape[1], hidden)).astype(np.float32), np.zeros((hidden + inputs.shape[1] + 1, wanted.shape[1]), np.float32))
    inner = network._inner(inputs)
    scale = np.sqrt((inner ** 2).mean(0) + 1e-6)
    inner = inner / scale
    mean, square = np.zeros_like(network.out), np.zeros_like(network.out)
    for step in range(1, rounds + 1):  # Adam on all rows at once
        guess = inner @ network.out
        guess = np.exp(guess - guess.max(1, keepdims=True))
        slope = inner.T @ (guess / guess.sum(1, keepdims=True) - wanted) / len(inner) + 1e-4 * network.out
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        network.out = network.out - 0.03 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    network.out = network.out / scale[:, None]
    return network


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to unit length, and the logarithms of their lengths."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    length = np.linalg.norm(vectors / largest, axis=1, keepdims=True)
    return (vectors / largest / length).astype(np.float32), np.log(largest) + np.log(length)


@dataclass
class Router:
    """Places rows by direction and length, and routes queries by direction: their length changes no order."""

    rows: Network
    queries: Network
    usual: float  # mean logarithm of the length

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The partition of each row."""
        unit, length = _directions(vectors)
        return self.rows.scores(np.hstack([unit, length - self.usual]).astype(np.float32)).argmax(1)

    def route(self, vectors: np.ndarray) -> np.ndarray:
        """All partitions for each query, the most probable first."""
        return np.argsort(-self.queries.scores(_directions(vectors)[0]), axis=1, kind="stable")


def fit_router(sample: np.ndarray, parts: int, k: int) -> Router:
    """Partition the neighbour graph of ``sample``, then learn where rows belong and where queries find their neighbours."""
    n = len(sample)
    near = neighbour_graph((sample / np.abs(sample).max()).astype(np.float32), min(k, n - 1))
    label = balanced_parts(near, parts) if n > parts else np.arange(n)
    unit, length = _directions(sample)
    rows = fit_network(np.hstack([unit, length - length.mean()]).astype(np.float32), np.eye(parts, dtype=np.float32)[label])
    router = Router(rows, rows, float(length.mean()))
    wanted = np.zeros((n, parts), np.float32)
    np.add.at(wanted, (np.arange(n)[:, None], router.place(sample)[near]), 1 / max(1, near.shape[1]))
    router.queries = fit_network(unit, wanted)
    return router


def enough_partitions(placed: DataFrame, queries: pd.DataFrame, router: Router, k: int, recall: float) -> int:
    """The fewest partitions per query that hold ``recall`` of the ``k`` nearest of all rows in ``placed``."""
    def nearest(batches):
        for batch in batches:
            found = nearest_in_block(queries, batch, k)
            yield found.assign(part=found["vec_id"].map(dict(zip(batch["vec_id"], batch["part"]))))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = placed.mapInPandas(nearest, "query_id long, vec_id long, score double, part int").withColumn(
        "rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "part").collect()
    if not found:
        return 1
    place = dict(zip(queries["vec_id"], np.argsort(router.route(np.stack(queries["embedding"].to_list())), axis=1)))
    shares = np.cumsum(np.bincount([place[r.query_id][r.part] for r in found])) / len(found)
    return int(np.searchsorted(shares, recall)) + 1


def nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows with the greatest inner product for each query, itself aside; ties go to smaller ids."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    rows = rows.drop_duplicates("vec_id").sort_values("vec_id")
    # Of equal vectors only the k + 1 smallest ids can be among the nearest.
    same = rows["embedding"].map(lambda v: v.tobytes())
    rows = rows[rows.groupby(same).cumcount() <= k]
    ids, wanted = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    vectors, asked = (np.stack(x["embedding"].to_list()).astype(np.float64) for x in (rows, queries))
    found = []
    for at in range(0, len(asked), 512):
        scores = asked[at:at + 512] @ vectors.T
        scores[wanted[at:at + 512, None] == ids] = -np.inf
        least = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        # Products of equal vectors can differ in their last digits here, so near ones stay and are taken again.
        least = np.where(np.isfinite(least), least - 1e-9 * (1 + np.abs(least)), -np.finfo(float).max)
        q, r = np.nonzero(scores >= least[:, None])
        exact = np.einsum("ij,ij->i", asked[at + q], vectors[r])
        order = np.lexsort((ids[r], -exact, q))
        q, r, exact = q[order], r[order], exact[order]
        first = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append(pd.DataFrame({"query_id": wanted[at + q[first]], "vec_id": ids[r[first]], "score": exact[first]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, partitions: int = 32, recall: float = 0.93,
                       sample_rows: int = 8192, measured_queries: int = 512) -> DataFrame:
    """(query_id, rank, vec_id, score): for rows of ``vectors`` (vec_id, embedding) that are queries, the nearest found.

    ``is_query`` is a condition on vec_id. Every other row is a candidate for a query.
    Nearness is the inner product in double precision; ties go to smaller ids. Graph and
    classifiers come from ``sample_rows`` rows. A query looks into as many of the
    ``partitions`` (a power of two) as ``measured_queries`` queries, compared with all
    rows, need to keep ``recall`` of their neighbours, and into more where these hold fewer
    than ``k`` candidates. Vectors that are null, zero, of another length than most, or have null or
    non-finite components take no part, nor do rows without an id. Of rows that share an
    id only one takes part in each partition.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(finite & F.exists("embedding", lambda x: x != 0))
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("embedding") == sizes.n)
    sample = np.array([r.embedding for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()])
    router = fit_router(sample, partitions, k)

    def place(batches):
        for batch in batches:
            yield batch.assign(part=router.place(np.stack(batch["embedding"].to_list())).astype(np.int32))

    placed = rows.mapInPandas(place, "vec_id long, embedding array<double>, part int").checkpoint()
    queries = placed.filter(F.expr(is_query)).select("vec_id", "embedding")
    some = queries.dropDuplicates(["vec_id"]).orderBy(F.xxhash64("vec_id", F.lit("query")), "vec_id").limit(measured_queries).collect()
    some = pd.DataFrame({"vec_id": [r.vec_id for r in some], "embedding": [np.array(r.embedding) for r in some]})
    probes = enough_partitions(placed, some, router, k, recall)

    held = {r.part: r for r in placed.groupBy("part").agg(F.count("*").alias("rows"), F.count_distinct("vec_id").alias("ids")).collect()}
    # Any partition may hold the query itself, so each counts for one candidate less.
    others = np.array([held[i].ids - 1 if i in held else 0 for i in range(partitions)])

    def route(batches):
        for batch in batches:
            order = router.route(np.stack(batch["embedding"].to_list())).astype(np.int32)
            enough = np.maximum(probes, 1 + (np.cumsum(others[order], axis=1) < k).sum(axis=1))
            yield batch.assign(parts=[parts[:n] for parts, n in zip(order, enough)])

    routed = queries.mapInPandas(route, "vec_id long, embedding array<double>, parts array<int>").checkpoint()
    # Partitions with many rows or queries are split into blocks; two numbers for each partition.
    row_blocks = {i: 1 + r.rows // BLOCK for i, r in held.items()}
    query_blocks = {r.part: 1 + r["count"] // BLOCK for r in routed.select(F.explode("parts").alias("part")).groupBy("part").count().collect()}

    def blocks(counts):
        return F.element_at(F.array(*[F.lit(counts.get(i, 1)) for i in range(partitions)]), F.col("part") + 1)

    one = lambda counts, name: F.pmod(F.xxhash64("vec_id"), blocks(counts)).cast("int").alias(name)
    every = lambda counts, name: F.explode(F.sequence(F.lit(0), (blocks(counts) - 1).cast("int"))).alias(name)
    keys = ["part", "row_block", "query_block"]
    placed = placed.select("*", one(row_blocks, "row_block")).select("*", every(query_blocks, "query_block"))
    asked = routed.select("vec_id", "embedding", F.explode("parts").alias("part")).select(
        "*", one(query_blocks, "query_block")).select("*", every(row_blocks, "row_block"))
    found = asked.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInPandas(
        lambda q, r: nearest_in_block(q.drop_duplicates("vec_id"), r, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth row of table ``embeddings``."""
    return nearest_neighbours(read(spark, folder, "embeddings"), "vec_id % 20 = 0")
