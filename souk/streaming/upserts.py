"""Keyed tables kept current from change streams.

A streaming aggregation holds the latest record per key in Spark's state
store (update output mode); each micro-batch hands the keys it changed to
``foreachBatch``. The table is split into buckets by a hash of the key, and a
batch writes a new version of the buckets it touches, with those keys
replaced. A small list, written last, says which version of each bucket is
current: readers see a batch whole or not at all, and a batch replayed after a
failure writes the same version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.functions.columns import goods_cents
from souk.sources.tables import schema_of


BUCKETS = 64  # of a new table
BUCKET_ROWS = 5_000_000  # a bucket's rows on average, beyond which a table gets four times as many buckets
INITIAL = -1  # version of the rows that a table starts with, before any batch
LISTED = "bucket int, version int, n_rows long, buckets int"


def _current_buckets(spark: SparkSession, table: str, before: int | None = None) -> dict[int, Row]:
    """What is listed for each current bucket, optionally as it was before batch ``before``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    for v in sorted((int(n[8:]) for n in names if n.startswith("current=")), reverse=True):
        folder = f"{table}/current={v}"
        if (before is None or v < before) and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")):
            return {r.bucket: r for r in spark.read.schema(LISTED).parquet(folder).fillna({"n_rows": 0, "buckets": BUCKETS}).collect()}
    return {}


def _read_buckets(spark: SparkSession, table: str, listed: dict[int, Row]) -> DataFrame:
    return spark.read.parquet(*[f"{table}/v={r.version}/bucket={b}" for b, r in sorted(listed.items())])


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the table after the last whole batch."""
    return _read_buckets(spark, table, _current_buckets(spark, table)).filter(~F.col("deleted")).drop("deleted")


def read_before(spark: SparkSession, table: str, version: int, columns: str) -> DataFrame:
    """The rows of the table as they were before batch ``version``; none, with ``columns``, if it did not exist."""
    listed = _current_buckets(spark, table, before=version)
    rows = _read_buckets(spark, table, listed) if listed else spark.createDataFrame([], columns)
    return rows.filter(~F.col("deleted")).drop("deleted")


def merge_changes(changes: DataFrame, table: str, key: str, version: int) -> None:
    """Replace the keys in ``changes``, one row each; rows marked ``deleted`` stay as marks only.

    Reads and writes nothing but the buckets that these keys fall into. Only when the table
    has outgrown its buckets does a batch write all of it, into four times as many.
    """
    spark = changes.sparkSession
    current = _current_buckets(spark, table, before=version)
    changes = changes.persist()
    try:
        before = number = max((r.buckets for r in current.values()), default=BUCKETS)
        n_rows = sum(r.n_rows for r in current.values()) + changes.count()
        while n_rows > number * BUCKET_ROWS:
            number *= 4
        bucket = F.pmod(F.xxhash64(key), F.lit(number)).cast("int")
        touched = {r[0] for r in changes.select(bucket).distinct().collect()}  # ``number`` of them at most
        old = {b: r for b, r in current.items() if b in touched or number > before}
        rows = changes
        if old:
            kept = _read_buckets(spark, table, old).join(changes.select(key), key, "left_anti")
            rows = kept.unionByName(changes)
        rows.withColumn("bucket", bucket).repartition("bucket") \
            .write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/v={version}")
    finally:
        changes.unpersist()
    now = [r for b, r in current.items() if b not in old]
    if touched or old:
        now += [(r["bucket"], version, r["count"], number)
                for r in spark.read.parquet(f"{table}/v={version}").groupBy("bucket").count().collect()]
    if now:
        spark.createDataFrame(now, LISTED).coalesce(1).write.mode("overwrite").parquet(f"{table}/current={version}")


# ---------------------------------------------------------------- shopper upserts


def read_change_stream(spark: SparkSession, folder: str, table: str = "shopper_updates",
                       files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema_of(table))
                 .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def start_shopper_upsert(changes: DataFrame, shoppers: DataFrame, table: str,
                         checkpoint: str) -> StreamingQuery:
    """Merge the shopper change stream into ``table`` (initialized from ``shoppers``).

    The state keeps, per shopper, the change with the greatest
    (changed_at, change_id) seen so far, so a change arriving late never
    overrides a newer one, and a repeated change row changes nothing.
    """
    order = F.struct("changed_at", "change_id")
    image = F.struct("op", "email", "full_name", "market_id", "marketing_opt_in", "changed_at")
    latest = (changes.groupBy("shopper_id").agg(F.max_by(image, order).alias("c"))
                     .select("shopper_id", "c.*"))
    spark = shoppers.sparkSession
    if not _current_buckets(spark, table):
        merge_changes(shoppers.select("shopper_id", "email", "full_name", "market_id", "marketing_opt_in",
                                      F.lit(None).cast("timestamp").alias("last_change_at"),
                                      F.lit(False).alias("deleted")), table, "shopper_id", INITIAL)

    def merge(batch: DataFrame, batch_id: int) -> None:
        image = ["email", "full_name", "market_id", "marketing_opt_in"]
        merge_changes(batch.select("shopper_id", *image, F.col("changed_at").alias("last_change_at"),
                                   (F.col("op") == "delete").alias("deleted")), table, "shopper_id", batch_id)

    return (latest.writeStream.outputMode("update").foreachBatch(merge)
                  .option("checkpointLocation", checkpoint).start())


# ---------------------------------------------------------------- running revenue


def read_purchase_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return read_change_stream(spark, folder, "purchases", files_per_batch)


def start_revenue_running(purchases: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep each purchase's latest version (state per purchase_id) and its revenue contribution.

    ``table`` holds one row per purchase: market_id and the goods it counts
    for (0 unless its latest status is paid or shipped). Market totals are a
    group-by over it (``market_revenue``).
    """
    ver = F.struct("market_id", "status", goods_cents("lines").alias("goods"))
    latest = (purchases.groupBy("purchase_id").agg(F.max_by(ver, "updated_at").alias("v"))
                       .select("purchase_id", "v.*"))
    counted = F.col("status").isin("paid", "shipped")

    def merge(batch: DataFrame, batch_id: int) -> None:
        revenue = F.when(counted, F.col("goods")).otherwise(F.lit(0))
        merge_changes(batch.select("purchase_id", "market_id", counted.alias("counted"),
                                   revenue.alias("revenue_cents"), F.lit(False).alias("deleted")),
                      table, "purchase_id", batch_id)

    return (latest.writeStream.outputMode("update").foreachBatch(merge)
                  .option("checkpointLocation", checkpoint).start())


def market_revenue(state: DataFrame) -> DataFrame:
    return state.groupBy("market_id").agg(
        F.count(F.when(F.col("counted"), 1)).alias("n_purchases"),
        F.sum("revenue_cents").alias("revenue_cents"))
