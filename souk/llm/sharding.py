"""Deal documents into shards through fixed virtual slots.

A document's id is hashed into one of a few thousand virtual slots and stays there. A small
table, the slot map, says which shard holds each slot. Rebalancing edits this map only: it
moves as few bytes as it takes to bring the shards to nearly equal size, or to fill one that
was added. The map is stored in versions, so each written corpus can be traced to its own.

Everything here is DataFrame functions. The lists held in one task have an element for each
slot, never for each document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.texts import read, unused
from souk.plans.loads import current_version, publish_version, read_versioned
from souk.session import output_dir, shared_dir

SLOTS = 4096
TOLERANCE = 0.01  # a shard this share over the mean size is left alone


def slot_of(record_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a document: a hash of its id, or of its text if it has none."""
    return F.pmod(F.when(record_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(record_id)), F.lit(slots)).cast("int")


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) and one more for the record itself."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def slot_sizes(documents: DataFrame, id_column: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """(slot, n_bytes, n_rows) of all slots, empty ones included."""
    found = documents.groupBy(slot_of(F.col(id_column), F.col(text), slots).alias("slot")).agg(
        F.sum(text_size(F.col(text))).alias("n_bytes"), F.count("*").alias("n_rows"))
    every = documents.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    return every.join(found, "slot", "left").na.fill(0, ["n_bytes", "n_rows"])


def balanced_map(sizes: DataFrame, shards: int, current: DataFrame | None = None, tolerance: float = TOLERANCE) -> DataFrame:
    """(slot, shard) for every slot of ``sizes``, with shards 0 to ``shards`` - 1 of nearly equal bytes.

    Slots stay where ``current`` has them as long as their shard's largest slots together
    are within ``tolerance`` of the mean size; its largest slot always stays. The others, and
    all slots without a shard, go largest first to the shard that is smallest then. Empty
    slots without a shard are dealt in turn.
    """
    if current is None:
        placed = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        placed = sizes.join(current.select("slot", "shard"), "slot", "left").withColumn(
            "shard", F.when(F.col("shard") < shards, F.col("shard")))
    placed = placed.withColumn("shard", F.when((F.col("n_bytes") == 0) & F.col("shard").isNull(), F.col("slot") % shards)
                                         .otherwise(F.col("shard")))
    largest_first = Window.partitionBy("shard").orderBy(F.desc("n_bytes"), "slot")  # windows over one row for each slot
    up_to = largest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    limit = F.sum("n_bytes").over(Window.partitionBy()) / shards * (1 + tolerance)
    stays = F.col("shard").isNotNull() & ((F.sum("n_bytes").over(up_to) <= limit) | (F.row_number().over(largest_first) == 1)
                                          | (F.col("n_bytes") == 0))
    placed = placed.withColumn("home", F.when(stays, F.col("shard"))).select("slot", "n_bytes", "home").groupBy().agg(
        F.collect_list(F.struct("slot", "n_bytes", "home")).alias("slots"))

    load = "struct<n_bytes: bigint, shard: int>"
    kept = F.filter("slots", lambda s: s["home"].isNotNull())
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.struct(
        F.aggregate(F.filter(kept, lambda s: s["home"] == i), F.lit(0).cast("long"), lambda sum, s: sum + s["n_bytes"]),
        i.cast("int")).cast(load))
    moving = F.reverse(F.array_sort(F.transform(F.filter("slots", lambda s: s["home"].isNull()),
                                                lambda s: F.struct(s["n_bytes"].alias("n_bytes"), s["slot"].alias("slot")))))

    def place(done: Column, slot: Column) -> Column:
        """Put ``slot`` into the smallest shard, the first in ``loads``."""
        smallest = done["loads"][0]
        grown = F.struct(smallest["n_bytes"] + slot["n_bytes"], smallest["shard"]).cast(load)
        return F.struct(F.array_sort(F.concat(F.slice(done["loads"], 2, max(1, shards)), F.array(grown))).alias("loads"),
                        F.concat(done["map"], F.array(F.struct(slot["slot"], smallest["shard"]).cast("struct<slot: int, shard: int>"))).alias("map"))

    start = F.struct(F.array_sort(loads).alias("loads"), F.transform(kept, lambda s: F.struct(
        s["slot"].alias("slot"), s["home"].alias("shard"))).cast("array<struct<slot: int, shard: int>>").alias("map"))
    return placed.select(F.inline(F.aggregate(moving, start, place)["map"]))


def largest_shard(sizes: DataFrame, slot_map: DataFrame) -> int:
    """Bytes in the largest shard."""
    return sizes.join(slot_map, "slot").groupBy("shard").agg(F.sum("n_bytes").alias("n")).agg(F.max("n")).first()[0]


def rebalance(spark: SparkSession, table: str, sizes: DataFrame, shards: int) -> DataFrame:
    """The slot map stored at ``table``, with a new version if another one has smaller shards.

    Earlier versions stay: files written with them can still be read by slot.
    """
    current = read_versioned(spark, table) if current_version(spark, table) else None
    edited = balanced_map(sizes, shards, current).coalesce(1).checkpoint()
    if current is not None and current.filter(F.col("shard") < shards).count() == edited.count() \
            and current.agg(F.max("shard")).first()[0] == shards - 1 \
            and largest_shard(sizes, current) <= largest_shard(sizes, edited):
        return current
    publish_version(spark, table, edited)
    return read_versioned(spark, table)


def write_shards(documents: DataFrame, slot_map: DataFrame, sizes: DataFrame, path: str,
                 id_column: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Write ``documents`` in a folder for each shard and return them as read back.

    Columns follow with the shard, the place in it (from 0, without gaps) and the virtual slot,
    named ``shard``, ``place`` and ``virtual_slot`` with underscores before names that
    ``documents`` has already. Places run through the shard's virtual slots, and in each
    through ids, nulls first; rows that are equal in id and text can swap places.
    """
    shard, place, slot, first = unused(documents, "shard", "place", "virtual_slot", "first_place")
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(slot_map, "slot").select(F.col("slot").alias(slot), F.col("shard").alias(shard),
                                                 F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias(first))
    in_slot = Window.partitionBy(slot).orderBy(id_column, F.crc32(F.coalesce(text, F.lit(""))), F.xxhash64(text))
    rows = documents.withColumn(slot, slot_of(F.col(id_column), F.col(text), slots))
    rows = rows.withColumn(place, F.row_number().over(in_slot)).join(F.broadcast(starts), slot)  # a row for each slot
    rows = rows.withColumn(place, F.col(place) + F.col(first) - 1).select(*documents.columns, shard, place, slot)
    rows.write.partitionBy(shard).parquet(path)
    return documents.sparkSession.read.schema(rows.schema).parquet(path)


def sharded_documents_job(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard table ``documents`` by bytes and return each document's size, checksum, shard and place in it."""
    documents = read(spark, folder, "documents")
    shared_dir(spark)
    sizes = slot_sizes(documents).checkpoint()
    slot_map = rebalance(spark, output_dir(spark, folder, "slot-map"), sizes, shards)
    shard, place, slot = unused(documents, "shard", "place", "virtual_slot")
    written = write_shards(documents, slot_map, sizes, f"{shared_dir(spark).rstrip('/')}/shards-{uuid.uuid4()}")
    return written.select("doc_id", text_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                          F.lit("bytes").alias("law"), F.col(shard).alias("shard"), F.col(place).cast("long").alias("slot"),
                          F.lit(None).cast("int").alias("grown_shard"), F.col(slot).alias("virtual_slot"))
