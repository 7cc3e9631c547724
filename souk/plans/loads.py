"""Jobs that publish tables: ingest with quarantine, exports, compaction, incremental loads.

Tables are Parquet folders. Reruns overwrite (whole table, or only the
partitions a run recomputes), so a job can be rerun or resumed after a
failure without duplicating rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.columns import (KNOWN_EVENT_TYPES, REVENUE_STATUSES, conform, is_json_object,
                                    norm_event_type, utc_date)
from souk.operators.dedup import first_per_key
from souk.plans.base import current_purchases, purchase_lines
from souk.session import output_dir, shared_dir, use_utc
from souk.sources.tables import read_table

CLEAN_EVENT_COLUMNS = ("event_id bigint, event_time timestamp, received_at timestamp, "
                       "device_id string, shopper_id bigint, event_type string, product_id bigint, "
                       "purchase_id bigint, market_id int, url string, props string, event_date date")


# ---------------------------------------------------------------- filesystem helpers


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under another name and rename it, so that it is never seen half written."""
    fs, unfinished = _fs(spark, f"{path}.unfinished")
    out = fs.create(unfinished, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(unfinished, _fs(spark, path)[1]):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small file written by ``write_text``; None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        reader.close()


def partition_files(spark: SparkSession, table: str, column: str) -> dict[str, tuple[int, int]]:
    """Per partition value of ``column``: (data files, bytes), from the file listing."""
    fs, p = _fs(spark, table)
    out = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.startswith(f"{column}="):
            continue
        files = [f for f in fs.listStatus(st.getPath())
                 if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
        out[name.split("=", 1)[1]] = (len(files), sum(int(f.getLen()) for f in files))
    return out


# ---------------------------------------------------------------- batch ingest


def split_events(site_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected): the clean event table and the quarantined rows with a reason."""
    ev = site_events.withColumn("event_type", norm_event_type("event_type"))
    known = F.col("event_type").isin(*KNOWN_EVENT_TYPES)
    json_ok = F.col("props").isNull() | is_json_object("props")
    rejected = ev.filter(~known | ~json_ok).withColumn(
        "reason", F.when(~known, F.lit("unknown event type"))
                   .otherwise(F.lit("props is not a JSON object")))
    clean = first_per_key(ev.filter(known & json_ok), ["event_id"], [F.col("received_at").asc()])
    clean = conform(clean.withColumn("event_date", utc_date("event_time")), CLEAN_EVENT_COLUMNS)
    return clean, rejected


def events_batch_ingest(spark: SparkSession, raw_root: str, table: str, quarantine: str) -> DataFrame:
    """Validate raw site events, write the clean table by event_date and quarantine bad rows."""
    use_utc(spark)
    clean, rejected = split_events(read_table(spark, raw_root, "site_events"))
    clean.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(table)
    rejected.write.mode("overwrite").parquet(quarantine)
    return read_clean_events(spark, table)


def read_clean_events(spark: SparkSession, table: str) -> DataFrame:
    return conform(spark.read.parquet(table), CLEAN_EVENT_COLUMNS)


def events_batch_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return events_batch_ingest(spark, root, output_dir(spark, root, "events_clean"),
                               output_dir(spark, root, "events_quarantine"))


# ---------------------------------------------------------------- partitioned export


def events_partitioned_export(spark: SparkSession, raw_root: str, folder: str) -> DataFrame:
    """Write clean events in folders by event_date and market_id; count them read back."""
    use_utc(spark)
    clean, _ = split_events(read_table(spark, raw_root, "site_events"))
    clean.hint("rebalance", "event_date", "market_id").write.mode("overwrite").partitionBy("event_date", "market_id").parquet(folder)
    back = spark.read.option("basePath", folder).parquet(folder)
    out = back.groupBy("event_date", "market_id", "event_type").agg(F.count("*").alias("n_events"))
    return conform(out, "event_date date, market_id int, event_type string, n_events bigint")


def events_partitioned_export_job(spark: SparkSession, root: str) -> DataFrame:
    return events_partitioned_export(spark, root, output_dir(spark, root, "events_export"))


EVENTS_BATCH_INGEST_SQL = """
SELECT * EXCLUDE (rn, referrer, user_agent) FROM (
  SELECT * REPLACE (lower(trim(event_type)) AS event_type),
         row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM site_events
  WHERE lower(trim(event_type)) IN ('page_view', 'product_view', 'search', 'add_to_cart',
                                    'remove_from_cart', 'checkout_start', 'purchase')
    AND (props IS NULL OR (json_valid(props) AND json_type(props) = 'OBJECT'))) WHERE rn = 1
"""

EVENTS_PARTITIONED_EXPORT_SQL = """
WITH c AS (SELECT * EXCLUDE (rn) FROM (
  SELECT * REPLACE (lower(trim(event_type)) AS event_type),
         row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
  FROM site_events
  WHERE lower(trim(event_type)) IN ('page_view', 'product_view', 'search', 'add_to_cart',
                                    'remove_from_cart', 'checkout_start', 'purchase')
    AND (props IS NULL OR (json_valid(props) AND json_type(props) = 'OBJECT'))) WHERE rn = 1)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, market_id, event_type, count(*) AS n_events
FROM c GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- compaction

def current_version(spark: SparkSession, table: str) -> str | None:
    """The newest version that was written whole; Spark marks it when its last task is done."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return max((n for n in names if n.startswith("v") and exists(spark, f"{table}/{n}/_SUCCESS")), default=None)


def read_versioned(spark: SparkSession, table: str) -> DataFrame:
    """The newest whole version; a version becomes visible all at once."""
    return spark.read.parquet(f"{table}/{current_version(spark, table)}")


def publish_version(spark: SparkSession, table: str, df: DataFrame, partition: str | None = None) -> str:
    """Write ``df`` beside the versions before it, which ``df`` may read."""
    old = current_version(spark, table)
    name = f"v{int(old[1:]) + 1 if old else 1:06d}"
    writer = df.write.mode("overwrite")
    (writer.partitionBy(partition) if partition else writer).parquet(f"{table}/{name}")
    return name


def empty_old_versions(spark: SparkSession, table: str, keep: int = 2) -> None:
    """Write empty tables over all versions but the newest ``keep``, down to those that are empty already."""
    newest = int((current_version(spark, table) or "v0")[1:])
    for number in range(newest - keep, 0, -1):
        old = f"{table}/v{number:06d}"
        if exists(spark, f"{old}/_SUCCESS"):
            rows = spark.read.parquet(old)
            if rows.isEmpty():
                break
            spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(old)


def replace_partitions(df: DataFrame, table: str, *columns: str) -> None:
    """Write ``df`` in folders by ``columns``, replacing those folders that it has rows for.

    Rows of a folder are brought together first, and a large folder is split by size, so
    the number of files follows the data and not the number of tasks.
    """
    (df.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*columns).parquet(table))


def compact(spark: SparkSession, table: str, partition: str, target_bytes: int) -> str:
    """Rewrite the current version with about ``target_bytes`` per file in each partition.

    Each partition value gets ceil(bytes / target) hash buckets, and every
    bucket is written by one task, so a partition ends with at most that many
    files. The new version is written beside the old one, so readers see either whole.
    """
    version = current_version(spark, table)
    src = f"{table}/{version}"
    sizes = partition_files(spark, src, partition)
    # One row per partition value: bounded by the number of partitions.
    buckets = spark.createDataFrame(
        [(k, max(1, math.ceil(b / target_bytes))) for k, (_, b) in sizes.items()],
        "__p string, __n int")
    df = spark.read.parquet(src)
    df = (df.join(F.broadcast(buckets), df[partition].cast("string") == F.col("__p"))
            .withColumn("__bucket", F.pmod(F.xxhash64(*[c for c in df.columns if c != partition]),
                                          F.col("__n")))
            .repartition(partition, "__bucket").drop("__p", "__n", "__bucket"))
    return publish_version(spark, table, df, partition)


def event_files_compaction(spark: SparkSession, raw_root: str, table: str,
                           target_bytes: int = 128 << 20, small_files: int = 16,
                           verify: bool = False) -> DataFrame:
    """Land clean events as many small files per day, compact them, and report per day.

    With ``verify`` the rows before and after are compared as multisets (two
    extra shuffles of the table) and a difference fails the job.
    """
    use_utc(spark)
    clean, _ = split_events(read_table(spark, raw_root, "site_events"))
    # Landing batches leave several small files per day, as arrivals do.
    landed = clean.repartition("event_date", F.pmod(F.xxhash64("event_id"), F.lit(small_files)))
    publish_version(spark, table, landed, "event_date")
    before = read_versioned(spark, table)
    version = compact(spark, table, "event_date", target_bytes)
    after = read_versioned(spark, table)
    if verify and (before.exceptAll(after).limit(1).count() or after.exceptAll(before).limit(1).count()):
        raise RuntimeError("compaction changed the table's rows")
    files = partition_files(spark, f"{table}/{version}", "event_date")
    empty_old_versions(spark, table)  # the landed files stay until the next run, for readers that still use them
    counts = after.groupBy("event_date").agg(F.count("*").alias("n_rows"),
                                             F.countDistinct("event_id").alias("n_events"))
    fdf = spark.createDataFrame([(k, v[0]) for k, v in files.items()], "d string, files_after int")
    out = counts.join(F.broadcast(fdf), counts.event_date.cast("string") == fdf.d)
    return conform(out, "event_date date, n_rows bigint, n_events bigint, files_after int")


def event_files_compaction_job(spark: SparkSession, root: str) -> DataFrame:
    return event_files_compaction(spark, root, output_dir(spark, root, "events_compacted"))


# ---------------------------------------------------------------- incremental daily revenue

DAILY_REVENUE_COLUMNS = ("day date, merchant_id bigint, units bigint, revenue_cents bigint, "
                         "n_purchases bigint")


def daily_merchant_revenue(purchases: DataFrame, products: DataFrame,
                           days: list | None = None) -> DataFrame:
    """Per UTC day of placed_at and merchant: units, revenue, purchases (paid or shipped)."""
    purchases = purchases.withColumn("day", utc_date("placed_at"))
    if days is not None:  # all versions of a purchase have the same day
        purchases = purchases.filter(F.col("day").isin(days))
    cur = current_purchases(purchases).filter(F.col("status").isin(*REVENUE_STATUSES))
    lines = purchase_lines(cur).join(products.select("product_id", "merchant_id"), "product_id", "left")
    out = lines.groupBy("day", "merchant_id").agg(
        F.sum("quantity").alias("units"), F.sum("amount_cents").alias("revenue_cents"),
        F.countDistinct("purchase_id").alias("n_purchases"))
    return conform(out, DAILY_REVENUE_COLUMNS)


def update_daily_revenue(spark: SparkSession, purchases: DataFrame, products: DataFrame,
                         table: str) -> int:
    """One incremental run: recompute only the days touched by purchase versions not seen yet.

    ``table``__seen lists the versions (purchase_id, updated_at) of earlier runs, so one
    that arrives late counts as new however old it is. It is extended after the day
    partitions are rewritten: a run stopped in between redoes the same days next time,
    and recomputing a day from all its versions never counts twice. Returns the number
    of days rewritten.
    """
    seen = f"{table}__seen"
    new = purchases.select("purchase_id", "updated_at", utc_date("placed_at").alias("day")).distinct()
    if exists(spark, f"{seen}/_SUCCESS"):
        new = new.join(spark.read.parquet(seen), ["purchase_id", "updated_at"], "left_anti")
    shared_dir(spark)
    new = new.checkpoint()
    # The days of new versions: a short list, used to read those days only.
    days = [r.day for r in new.select("day").distinct().collect()]
    if not days:
        return 0
    rows = daily_merchant_revenue(purchases, products, days).withColumn("live", F.lit(True))
    # A marker row per rewritten day makes sure a day that lost all its revenue is
    # still replaced; readers drop the markers.
    markers = spark.createDataFrame([(d,) for d in days], "day date").select(
        "day", F.lit(None).cast("bigint").alias("merchant_id"), F.lit(0).cast("bigint").alias("units"),
        F.lit(0).cast("bigint").alias("revenue_cents"), F.lit(0).cast("bigint").alias("n_purchases"),
        F.lit(False).alias("live"))
    replace_partitions(rows.unionByName(markers), table, "day")
    new.select("purchase_id", "updated_at").write.mode("append").parquet(seen)
    return len(days)


def read_daily_revenue(spark: SparkSession, table: str) -> DataFrame:
    return conform(spark.read.parquet(table).filter("live"), DAILY_REVENUE_COLUMNS)


DAILY_MERCHANT_REVENUE_SQL = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) rn
                                          FROM purchases) WHERE rn = 1 AND status IN ('paid', 'shipped')),
l AS (SELECT purchase_id, CAST(timezone('UTC', placed_at) AS DATE) AS day, l.product_id AS product_id,
             l.quantity AS quantity, l.quantity::BIGINT * l.unit_price_cents AS amount
      FROM (SELECT purchase_id, placed_at, unnest(lines) AS l FROM cur)
      WHERE l.quantity > 0 AND l.unit_price_cents IS NOT NULL)
SELECT day, p.merchant_id, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount) AS BIGINT) AS revenue_cents,
       count(DISTINCT purchase_id) AS n_purchases
FROM l LEFT JOIN products p USING (product_id) GROUP BY 1, 2
"""
