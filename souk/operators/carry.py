"""As-of lookups inside a key: the last marked row at or before each row.

``carry_last`` gives every row the value of the latest row (in a total order)
at or before it whose ``value`` is set. It is the as-of join of a key's rows
with themselves, written without pairing rows: rows are split by (key, time
bucket) so a hot key spreads over many tasks, each bucket resolves its own
rows with a running ``last``, and one summary row per (key, bucket) carries
the last value into later buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 3_600_000_000  # one hour, in the microsecond units of the order column


def carry_last(df: DataFrame, key: str, t: str, tiebreak: Sequence[str], value: Column,
               out: str, bucket: int = BUCKET) -> DataFrame:
    """Add ``out``: ``value`` of the last row up to and including this one.

    Rows are ordered by the numeric column ``t`` then ``tiebreak`` (all
    ascending; negate a column to scan backwards). Rows whose ``value`` is
    null are skipped as sources.
    """
    order = [t, *tiebreak]
    rows = (df.withColumn("__v", value)
              .withColumn("__b", F.floor(F.col(t) / F.lit(bucket))))
    inside = Window.partitionBy(key, "__b").orderBy(*order) \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__own", F.last("__v", ignorenulls=True).over(inside))
    # The bucket's last row holds the bucket's last value; carry it to later buckets.
    summary = rows.groupBy(key, "__b").agg(
        F.max_by("__own", F.struct(*order)).alias("__blast"))
    per_key = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__carry", F.last("__blast", ignorenulls=True).over(per_key)) \
                     .select(key, "__b", "__carry")
    return (rows.join(summary, [key, "__b"], "left")
                .withColumn(out, F.coalesce("__own", "__carry"))
                .drop("__v", "__b", "__own", "__carry"))


def order_key(c: str | Column) -> Column:
    """A timestamp as microseconds, for use as the order column ``t``."""
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def running_totals(df: DataFrame, key: str, ts: str, tiebreak: str, sums: Sequence[str],
                   bucket: int = BUCKET) -> DataFrame:
    """Per row, in (ts, tiebreak) order within ``key``: position, running sums and previous ts.

    Adds ``__pos`` (1-based), ``__run_<c>`` for each column in ``sums`` and
    ``__prev_ts`` (null for the key's first row). Rows are partitioned by
    (key, time bucket); one summary row per bucket supplies the counts, sums
    and last time of all earlier buckets, so a hot key never sits in one task.
    """
    t = F.unix_micros(F.col(ts))
    rows = df.withColumn("__t", t).withColumn("__b", F.floor(F.col("__t") / F.lit(bucket)))
    w = Window.partitionBy(key, "__b").orderBy("__t", tiebreak)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__n_in", F.count("*").over(upto)) \
               .withColumn("__prev_in", F.lag("__t").over(w))
    for c in sums:
        rows = rows.withColumn(f"__s_in_{c}", F.sum(c).over(upto))
    summary = rows.groupBy(key, "__b").agg(
        F.count("*").alias("__bn"), F.max("__t").alias("__blast"),
        *[F.sum(c).alias(f"__bs_{c}") for c in sums])
    before = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        key, "__b",
        F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__n_off"),
        F.lag("__blast").over(Window.partitionBy(key).orderBy("__b")).alias("__prev_b"),
        *[F.coalesce(F.sum(f"__bs_{c}").over(before), F.lit(0)).alias(f"__s_off_{c}") for c in sums])
    out = rows.join(summary, [key, "__b"], "left") \
              .withColumn("__pos", F.col("__n_off") + F.col("__n_in")) \
              .withColumn("__prev_ts", F.timestamp_micros(F.coalesce("__prev_in", "__prev_b")))
    for c in sums:
        out = out.withColumn(f"__run_{c}", F.col(f"__s_off_{c}") + F.col(f"__s_in_{c}"))
    drop = ["__t", "__b", "__n_in", "__prev_in", "__n_off", "__prev_b"]
    drop += [f"__s_in_{c}" for c in sums] + [f"__s_off_{c}" for c in sums]
    return out.drop(*drop)
