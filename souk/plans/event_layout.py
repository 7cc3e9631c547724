"""The clean event table laid out so that filters by day, market or product skip most files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.columns import utc_date
from souk.plans.base import clean_events
from souk.session import output_dir, use_utc
from souk.sources.tables import read_table

FILES = 400
BITS = 4  # of each column's place that go into the curve


def _bucket(value: Column, bounds: list) -> Column:
    """How many of ``bounds`` lie below the value; 0 for null."""
    return reduce(Column.__add__, [F.when(value > F.lit(b), 1).otherwise(0) for b in bounds], F.lit(0))


def z_order(df: DataFrame, columns: dict[str, Column], bits: int = BITS) -> Column:
    """Position on a space-filling curve: the interleaved bits of each column's place among its quantiles."""
    shares = [i / 2**bits for i in range(1, 2**bits)]
    found = df.agg(*[F.percentile_approx(c, shares, 10_000).alias(name) for name, c in columns.items()]).first()
    places = [_bucket(c, sorted(set(found[name] or []))) for name, c in columns.items()]
    last = len(places) - 1
    return reduce(Column.bitwiseOR, [F.shiftleft(F.shiftright(place, bit).bitwiseAND(1), bit * len(places) + last - i)
                                     for i, place in enumerate(places) for bit in range(bits)])


def write_event_layout(site_events: DataFrame, table: str, files: int = FILES) -> DataFrame:
    """Write clean events in about ``files`` files of similar size along the curve, and read them back with ``file``.

    Rows at the same place of the curve, such as those of a very popular product on one
    day, are spread over as many files as they need by a hash of their id.
    """
    spark = site_events.sparkSession
    events = clean_events(site_events)
    # Replays change quantiles little, so they are left in here and the events are deduplicated once.
    place = z_order(site_events, {"day": F.unix_date(utc_date("event_time")), "market": F.col("market_id"), "product": F.col("product_id")})
    order = ["__place", F.xxhash64("event_id")]
    ordered = events.withColumn("__place", place).repartitionByRange(files, *order).sortWithinPartitions(*order).drop("__place")
    ordered.write.mode("overwrite").parquet(table)
    return spark.read.schema(ordered.schema).parquet(table).select("*", F.col("_metadata.file_name").alias("file"))


def event_table_layout_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    stored = write_event_layout(read_table(spark, root, "site_events"), output_dir(spark, root, "event_layout"))
    return stored.select("event_id", "event_time", "event_type", "market_id", "product_id", "file")
