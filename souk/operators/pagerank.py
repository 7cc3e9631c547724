"""Weighted PageRank by power iteration over an edge DataFrame.

PR(v) = (1 - d) / N + d * sum over edges (u -> v) of PR(u) * w(u, v) / W(u),
with W(u) the total weight leaving u. Each round is one join of the edges
with the current ranks and one partially aggregated group-by on the target.
Rounds stop when no rank moves by more than ``tol`` relative. Ranks are
checkpointed to the shared folder every few rounds to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import shared_dir


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
                      max_rounds: int = 1000, check_every: int = 10) -> DataFrame:
    """Returns (node, pagerank) over the nodes with an outgoing edge; ranks sum to 1.

    Every node must have an outgoing edge (true for an undirected graph given
    as both directions), so no rank mass is lost to dangling nodes. Ranks
    start in proportion to each node's total weight, close to the answer for
    an undirected graph. Every ``check_every`` rounds the ranks are
    checkpointed and compared with the round before; iteration stops when no
    rank moved by more than ``tol`` relative, which leaves the ranks within
    about tol * d / (1 - d) of the stationary solution.
    """
    shared_dir(edges.sparkSession)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("__wsum"))
    e = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("__wsum")).alias("p"))
              .checkpoint())
    nodes = out_w.select(F.col("src").alias("node"), "__wsum").checkpoint()
    n = nodes.count()
    total = nodes.agg(F.sum("__wsum")).first()[0]
    ranks = nodes.select("node", (F.col("__wsum") / F.lit(total)).alias("pagerank"))
    base = (1.0 - damping) / n

    def step(r: DataFrame) -> DataFrame:
        contrib = (e.join(r.withColumnRenamed("node", "src"), "src")
                    .groupBy("dst").agg(F.sum(F.col("pagerank") * F.col("p")).alias("s")))
        return (nodes.select("node").join(contrib.withColumnRenamed("dst", "node"), "node", "left")
                     .select("node", (F.lit(base) + F.lit(damping) * F.coalesce("s", F.lit(0.0)))
                             .alias("pagerank")))

    for i in range(1, max_rounds + 1):
        if i % check_every:
            ranks = step(ranks)
            continue
        prev = ranks.checkpoint()
        ranks = step(prev).checkpoint()
        moved = (ranks.join(prev.withColumnRenamed("pagerank", "old"), "node")
                      .filter(F.abs(F.col("pagerank") - F.col("old")) > F.lit(tol) * F.col("old"))
                      .count())
        if moved == 0:
            return ranks
    raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
