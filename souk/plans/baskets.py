"""Market-basket analysis over current paid or shipped purchases.

A basket is the set of distinct products on a purchase's valid lines.
Frequent itemsets come from Spark ML's parallel FP-growth; rules and the
co-purchase graph are built from per-basket item pairs (a basket holds at
most a few dozen lines, so its pairs stay few).
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.columns import conform
from souk.operators.pagerank import weighted_pagerank
from souk.plans.base import purchase_lines, revenue_purchases
from souk.session import use_utc
from souk.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


def baskets(purchases: DataFrame) -> DataFrame:
    """(purchase_id, items): distinct products on valid lines, ascending."""
    lines = purchase_lines(revenue_purchases(purchases)).filter(F.col("product_id").isNotNull())
    return lines.groupBy("purchase_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def basket_pairs(b: DataFrame) -> DataFrame:
    """One row per basket and unordered item pair (a < b)."""
    x = b.select("purchase_id", F.explode("items").alias("a"))
    y = b.select("purchase_id", F.explode("items").alias("b"))
    return x.join(y, "purchase_id").filter(F.col("a") < F.col("b"))


def frequent_itemsets(purchases: DataFrame, min_share: float = 0.005, max_size: int = 3) -> DataFrame:
    b = baskets(purchases)
    n = b.count()
    min_count = max(1, math.ceil(min_share * n - 1e-9))
    # FP-growth keeps itemsets with count >= ceil(minSupport * n); half a basket below the
    # target keeps the rounding exact, and the filter below re-applies the exact minimum.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0).fit(b)
    sets = (model.freqItemsets.withColumn("size", F.size("items"))
                 .filter((F.col("size") <= max_size) & (F.col("freq") >= min_count))
                 .select(F.array_sort("items").alias("items"), "size",
                         F.col("freq").alias("support"), (F.col("freq") / F.lit(n)).alias("share")))
    return conform(sets, "items array<bigint>, size int, support bigint, share double")


def frequent_itemsets_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_itemsets(_tables(spark, root).purchases)


def association_rules(purchases: DataFrame, min_share: float = 0.001, min_support: int = 2,
                      min_confidence: float = 0.05) -> DataFrame:
    b = baskets(purchases)
    n = b.agg(F.count("*")).scalar()
    singles = b.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    floor_support = F.greatest(F.lit(min_support), F.ceil(F.lit(min_share) * n))
    pairs = basket_pairs(b).groupBy("a", "b").agg(F.count("*").alias("support")) \
                           .filter(F.col("support") >= floor_support)
    both = pairs.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "support") \
                .unionByName(pairs.select(F.col("b").alias("antecedent"),
                                          F.col("a").alias("consequent"), "support"))
    na = singles.select(F.col("item").alias("antecedent"), F.col("n").alias("na"))
    nb = singles.select(F.col("item").alias("consequent"), F.col("n").alias("nb"))
    rules = (both.join(na, "antecedent").join(nb, "consequent")
                 .withColumn("confidence", F.col("support") / F.col("na"))
                 .withColumn("lift", F.col("confidence") / (F.col("nb") / n))
                 .filter(F.col("confidence") >= min_confidence))
    return conform(rules, "antecedent bigint, consequent bigint, support bigint, confidence double, "
                          "lift double")


def association_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return association_rules(_tables(spark, root).purchases)


_BASKETS_SQL = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) rn
                                          FROM purchases) WHERE rn = 1 AND status IN ('paid', 'shipped')),
bi AS (SELECT DISTINCT purchase_id, l.product_id AS item FROM (SELECT purchase_id, unnest(lines) AS l FROM cur)
       WHERE l.quantity > 0 AND l.unit_price_cents IS NOT NULL AND l.product_id IS NOT NULL),
nb AS (SELECT count(DISTINCT purchase_id) AS B FROM bi),
single AS (SELECT item, count(*) AS n FROM bi GROUP BY 1)"""

ASSOCIATION_RULES_SQL = _BASKETS_SQL + """,
pairs AS (SELECT x.item AS a, y.item AS b, count(*) AS support FROM bi x JOIN bi y
          ON x.purchase_id = y.purchase_id AND x.item <> y.item GROUP BY 1, 2)
SELECT p.a AS antecedent, p.b AS consequent, p.support, p.support / sa.n AS confidence,
       (p.support / sa.n) / (sb.n / nb.B) AS lift
FROM pairs p JOIN single sa ON sa.item = p.a JOIN single sb ON sb.item = p.b, nb
WHERE p.support >= greatest(2, ceil(0.001 * nb.B)) AND p.support / sa.n >= 0.05
"""


FREQUENT_ITEMSETS_SQL = _BASKETS_SQL + """,
s1 AS (SELECT [item] AS items, 1 AS size, count(*) AS support FROM bi GROUP BY item),
s2 AS (SELECT [x.item, y.item] AS items, 2 AS size, count(*) AS support FROM bi x JOIN bi y
       ON x.purchase_id = y.purchase_id AND x.item < y.item GROUP BY x.item, y.item),
s3 AS (SELECT [x.item, y.item, z.item] AS items, 3 AS size, count(*) AS support FROM bi x
       JOIN bi y ON x.purchase_id = y.purchase_id AND x.item < y.item
       JOIN bi z ON z.purchase_id = x.purchase_id AND y.item < z.item GROUP BY x.item, y.item, z.item),
s AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT items, CAST(size AS INTEGER) AS size, support, support / nb.B AS share
FROM s, nb WHERE support >= ceil(0.005 * nb.B)
"""


def copurchase_pagerank(purchases: DataFrame, damping: float = 0.85, tol: float = 1e-8) -> DataFrame:
    pairs = basket_pairs(baskets(purchases)).groupBy("a", "b").agg(F.count("*").alias("w"))
    edges = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w") \
                 .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w"))
    ranks = weighted_pagerank(edges, damping=damping, tol=tol)
    degree = edges.groupBy("src").agg(F.count("*").alias("degree"))
    out = ranks.join(degree, ranks.node == degree.src).select(
        F.col("node").alias("product_id"), "pagerank", "degree")
    return conform(out, "product_id bigint, pagerank double, degree bigint")


def copurchase_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    return copurchase_pagerank(_tables(spark, root).purchases)
