"""Exact nearest-rank percentiles without sorting whole groups in one task.

Pass one builds a quantile sketch per group (``percentile_approx``, mergeable,
partially aggregated) and reads off a narrow value bracket around each target
rank. Pass two counts the values below each bracket and keeps a value
histogram of the values inside it. Only that small histogram is ranked with
a window, so no task ever sorts a whole (possibly hot) group. The brackets of up
to BROADCAST_GROUPS groups are broadcast, so the values themselves are never
shuffled; with more groups the values are shuffled by group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.session import shared_dir

ACCURACY = 10_000  # sketch rank error is at most n / ACCURACY
BROADCAST_GROUPS = 100_000


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      percents: Sequence[int], prefix: str = "p") -> DataFrame:
    """Per group: ``n`` and, for each integer percent q, column ``{prefix}{q}``.

    The q-th percentile is the smallest value v with at least q% of the group's
    values <= v (nearest rank, rank k = ceil(q * n / 100)). Nulls are ignored.
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(value).alias("__v")).filter(F.col("__v").isNotNull())
    eps = 3.0 / ACCURACY
    bounds: list[float] = []
    for q in percents:
        bounds += [max(0.0, q / 100 - eps), min(1.0, q / 100 + eps)]
    shared_dir(df.sparkSession)
    sketch = vals.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("__v", bounds, ACCURACY).alias("__b")).checkpoint()
    small = F.broadcast if sketch.count() <= BROADCAST_GROUPS else lambda groups: groups
    targets = sketch.select(
        *keys, "n",
        F.explode(F.array(*[
            F.struct(F.lit(q).alias("q"),
                     F.col("__b")[2 * i].alias("lo"),
                     F.col("__b")[2 * i + 1].alias("hi"))
            for i, q in enumerate(percents)])).alias("t"))
    targets = targets.select(*keys, "n", "t.*")
    # Integer rank target: k = ceil(q * n / 100), computed without floating point.
    targets = targets.withColumn("k", F.expr("(q * n + 99) div 100"))

    # Values inside each bracket, as a histogram, plus the count below the bracket.
    joined = vals.join(small(targets), keys)
    below = joined.groupBy(*keys, "q").agg(
        F.sum(F.when(F.col("__v") < F.col("lo"), 1).otherwise(0)).alias("below"))
    inside = (joined.filter((F.col("__v") >= F.col("lo")) & (F.col("__v") <= F.col("hi")))
                    .groupBy(*keys, "q", "__v").agg(F.count("*").alias("c")))
    w = Window.partitionBy(*keys, "q").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (inside.join(below, keys + ["q"]).join(targets.select(*keys, "q", "k"), keys + ["q"])
                    .filter(F.col("below") < F.col("k"))
                    .withColumn("cum", F.col("below") + F.sum("c").over(w))
                    .filter(F.col("cum") >= F.col("k"))
                    .groupBy(*keys, "q").agg(F.min("__v").alias("pv")))

    # Safety net: a target whose bracket missed its rank is answered from the full
    # histogram of its group. The sketch's error bound makes this set empty.
    missed = targets.select(*keys, "q", "k").join(picked, keys + ["q"], "left_anti")
    full = (vals.join(small(missed), keys).groupBy(*keys, "q", "k", "__v").agg(F.count("*").alias("c"))
                .withColumn("cum", F.sum("c").over(w))
                .filter(F.col("cum") >= F.col("k"))
                .groupBy(*keys, "q").agg(F.min("__v").alias("pv")))
    ranked = picked.unionByName(full)
    wide = ranked.groupBy(*keys).pivot("q", list(percents)).agg(F.first("pv"))
    for q in percents:
        wide = wide.withColumnRenamed(str(q), f"{prefix}{q}")
    return sketch.select(*keys, "n").join(wide, keys, "left")
