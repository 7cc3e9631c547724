"""Connected components of a graph given by its links, in a logarithmic number of rounds.

Each round has two steps, large star and small star (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): every node links its larger neighbours to
the smallest node it knows, then its smaller ones. Long chains thus halve again and
again until each component is a star around its smallest node. Both steps aggregate
partially before they shuffle. The links are checkpointed to the shared folder every
round, which cuts the lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import shared_dir


def linked_components(links: DataFrame, left: str, right: str, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``links`` that is linked to another one.

    ``component`` is the smallest node reachable. Repeated links, links of a node to
    itself and links with a null end change nothing.
    """
    shared_dir(links.sparkSession)
    pair = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"),
                        (F.col(left) != F.col(right)).alias("differ"))
    stars = pair.filter("differ").select("high", "low").distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        signature = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if signature == before or not signature[0]:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = signature
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        large = (both.join(least, "high").filter("low > high")
                     .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(least, "high").filter("low != least")
                      .select(F.col("low").alias("high"), F.col("least").alias("low")))
        stars = small.unionByName(least.withColumnRenamed("least", "low")).distinct().checkpoint()
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def connected_components(edges: DataFrame, node: str, hub: str) -> DataFrame:
    """(``node``, component) for nodes that link to hubs, such as shoppers to devices.

    Nodes that share a hub are linked; ``component`` is the smallest node reachable. A hub
    with very many nodes adds one link for each of them, not one for each pair.
    """
    member = edges.select(F.col(node).alias("n"), F.col(hub).alias("h")).distinct()
    first = member.groupBy("h").agg(F.min("n").alias("first"))
    found = linked_components(member.join(first, "h"), "n", "first").withColumnRenamed("node", "n")
    return member.select("n").distinct().join(found, "n", "left").select(
        F.col("n").alias(node), F.coalesce("component", "n").alias("component"))
