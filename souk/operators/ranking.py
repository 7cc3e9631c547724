"""Positions in a total order without funnelling all rows into one task.

A window with no partition (``row_number() over (order by ...)``) moves the
whole table into a single partition. Here the table is range-partitioned and
sorted by Spark's distributed sort, each row takes its index inside its
partition, and a tiny per-partition count table gives each partition its
offset. The sorted table is checkpointed once to the shared checkpoint folder
so both passes see the same partition assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.session import shared_dir


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "row_no") -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` (ties must be broken)."""
    shared_dir(df.sparkSession)
    ordered = (df.sort(*order)
                 .withColumn("__pid", F.spark_partition_id())
                 .withColumn("__mid", F.monotonically_increasing_id())
                 .checkpoint())
    counts = ordered.groupBy("__pid").agg(F.count("*").alias("__n"))
    offsets = counts.withColumn(
        "__off", F.coalesce(F.sum("__n").over(
            Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: bounded by the partition count, safe to broadcast.
    ranked = ordered.join(F.broadcast(offsets.select("__pid", "__off")), "__pid")
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return ranked.withColumn(out, F.col("__off") + local + 1).drop("__pid", "__mid", "__off")


def ntile_from_position(position: str | Column, n: str | Column, tiles: int) -> Column:
    """Tile 1..``tiles`` of a 1-based position among ``n`` rows.

    Consecutive groups whose sizes differ by at most one, larger groups first,
    the same split as SQL ``ntile``.
    """
    pos = F.col(position) if isinstance(position, str) else position
    n = F.col(n) if isinstance(n, str) else n
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1) \
            .otherwise(r + F.floor((pos - big - 1) / q) + 1).cast("int")
