"""Joins that stay balanced when many rows have no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_spread(left: DataFrame, right: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join on ``key`` in which rows of ``left`` without a key don't meet in one task.

    A plain join sends all null keys to the same partition. Here a second join column
    repeats the key, or holds ``spread_by`` where there is none, so a shuffle scatters
    those rows. They still match nothing. Both columns need the same type.
    """
    return (left.withColumn("__spread", F.coalesce(key, spread_by))
                .join(right.withColumn("__spread", F.col(key)), [key, "__spread"], "left").drop("__spread"))
