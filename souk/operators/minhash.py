"""Similar-set pairs by MinHash with banded locality-sensitive hashing (Broder, 1997).

1. Identical sets are collapsed to one representative (the smallest id);
   their members pair with each other at similarity 1.
2. Each distinct set gets ``bands x rows`` MinHash values, computed with
   built-in ``xxhash64``; each band of ``rows`` values is hashed to a bucket
   key. Sets sharing a bucket in any band become candidates.
3. Every candidate's exact Jaccard similarity is computed from the sets, so
   no pair below the threshold is returned. A pair at similarity s is missed
   only if no band agrees: probability (1 - s^rows)^bands (0.2% at s = 0.8
   with 16 bands of 5).
4. Pairs of representatives expand to pairs of their members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import shared_dir

BANDS = 16
ROWS = 5


def minhash_signatures(sets: DataFrame, key: str, items: str, n: int) -> DataFrame:
    """(key, m0 .. m{n-1}): n MinHash values per set (hash i = xxhash64 seeded by i).

    Items are exploded to rows and each MinHash is a plain ``min`` aggregate,
    so the work runs in generated code and is combined map-side.
    """
    ex = sets.select(key, F.explode(items).alias("__it")).withColumn("__h", F.xxhash64("__it"))
    return ex.groupBy(key).agg(*[F.min(F.xxhash64("__h", F.lit(seed))).alias(f"m{seed}")
                                 for seed in range(n)])


def similar_pairs(df: DataFrame, id_col: str, items_col: str, threshold: float,
                  bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs (a < b) of ids whose item sets have Jaccard similarity >= ``threshold``."""
    shared_dir(df.sparkSession)
    sets = df.select(F.col(id_col).alias("id"), F.array_sort(F.array_distinct(items_col)).alias("items"))
    # Sets feed five later steps; materialize them once in the shared checkpoint folder
    # instead of recomputing the text normalization upstream for each.
    sets = sets.withColumn("key", F.sha2(F.array_join("items", "\u0001"), 256)).checkpoint()
    reps = sets.groupBy("key").agg(F.min("id").alias("rep"))
    members = sets.select("id", "key").join(reps, "key")

    same = (members.alias("x").join(members.alias("y"), "key")
                   .filter(F.col("x.id") < F.col("y.id"))
                   .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"),
                           F.lit(1.0).alias("similarity")))

    distinct_sets = sets.join(reps, "key").filter(F.col("id") == F.col("rep")).select("rep", "items")
    sig = minhash_signatures(distinct_sets, "rep", "items", bands * rows)
    banded = sig.select("rep", F.posexplode(F.array(*[
        F.xxhash64(*[F.col(f"m{b * rows + j}") for j in range(rows)]) for b in range(bands)]))
        .alias("band", "bucket"))
    cand = (banded.alias("x").join(banded.alias("y"), ["band", "bucket"])
                  .filter(F.col("x.rep") < F.col("y.rep"))
                  .select(F.col("x.rep").alias("ra"), F.col("y.rep").alias("rb")).distinct())
    left = distinct_sets.select(F.col("rep").alias("ra"), F.col("items").alias("ia"))
    right = distinct_sets.select(F.col("rep").alias("rb"), F.col("items").alias("ib"))
    scored = (cand.join(left, "ra").join(right, "rb")
                  .withColumn("similarity", F.size(F.array_intersect("ia", "ib"))
                              / F.size(F.array_union("ia", "ib")))
                  .filter(F.col("similarity") >= threshold)
                  .select("ra", "rb", "similarity"))
    ma = members.select(F.col("rep").alias("ra"), F.col("id").alias("ida"))
    mb = members.select(F.col("rep").alias("rb"), F.col("id").alias("idb"))
    near = (scored.join(ma, "ra").join(mb, "rb")
                  .select(F.least("ida", "idb").alias("a"), F.greatest("ida", "idb").alias("b"),
                          "similarity"))
    return same.unionByName(near)
