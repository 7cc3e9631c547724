"""Mergeable frequency summaries.

``heavy_hitters`` finds the items holding at least a given share of rows in
one pass. Every partition keeps a Misra-Gries summary of at most k counters
(k = ceil(1 / eps)); the summaries are merged by summing counters per item,
which keeps the guarantee: each estimate undercounts by at most n / (k + 1).
Only k rows per partition are shuffled, however skewed the items are.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(col: str, k: int):
    def summarize(batches):
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            counts = batch[col].value_counts()
            total += int(counts.sum())
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"item": counters.index.astype("int64"),
                            "cnt": counters.values.astype("int64"),
                            "total": pd.Series([0] * len(counters), dtype="int64")})
        yield pd.DataFrame({"item": pd.Series([None], dtype="Int64"),
                            "cnt": pd.Series([0], dtype="int64"),
                            "total": pd.Series([total], dtype="int64")})
    return summarize


def heavy_hitters(df: DataFrame, col: str, share: float, eps: float) -> DataFrame:
    """Items of integer column ``col`` with at least ``share`` of the non-null rows.

    Returns (``col``, est): every item at or above ``share`` is returned, none
    below ``share - eps``, and est undercounts the true count by under eps x n.
    """
    k = int(math.ceil(1.0 / eps))
    summaries = df.select(F.col(col).cast("long").alias(col)).filter(F.col(col).isNotNull()) \
                  .mapInPandas(_misra_gries(col, k), "item long, cnt long, total long")
    merged = summaries.groupBy("item").agg(F.sum("cnt").alias("est"), F.sum("total").alias("n"))
    n = merged.filter(F.col("item").isNull()).agg(F.sum("n")).scalar()
    return (merged.filter(F.col("item").isNotNull() & (F.col("est") >= F.lit(share - eps) * n))
                  .select(F.col("item").alias(col), "est"))
