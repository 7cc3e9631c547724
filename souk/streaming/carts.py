"""Alerts for carts that were filled and then left alone, from the site event stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.streaming.events import known_stream
from souk.streaming.upserts import merge_changes, read_before

VISIT_GAP = "1 hour 1 microsecond"  # a pause of exactly an hour is not idle
ALERTS = "device_id string, idle_since timestamp, product_ids array<bigint>"
CARTS = "device_id string, products array<bigint>, deleted boolean"


def _after(cart: Column, changes: Column) -> Column:
    """The products in ``cart`` after ``changes``, which are in order of time."""
    return F.aggregate(changes, cart, lambda products, c: (
        F.when(c["event_type"] == "purchase", F.array().cast("array<bigint>"))
         .when(c["event_type"] == "add_to_cart", F.array_union(products, F.array(c["product_id"])))
         .otherwise(F.array_remove(products, c["product_id"]))))


def _first_received(changes: Column) -> Column:
    """The changes in order of time, only the first received copy of each, without those that name no product."""
    ordered = F.array_sort(changes)
    copied = lambda c, i: (i > 0) & (F.get(ordered, i - 1)["event_id"] == c["event_id"])
    named = lambda c: (c["event_type"] == "purchase") | c["product_id"].isNotNull()
    return F.filter(ordered, lambda c, i: ~F.coalesce(copied(c, i), F.lit(False)) & named(c))


def alert_batch(visits: DataFrame, batch_id: int, sink: str, carts: str) -> None:
    """Write the alerts of the visits that ended in one micro-batch, and keep what their carts hold.

    ``carts`` has the products left in each device's cart by earlier batches. A batch replayed
    after a failure reads them as they were before it and writes the same files again.
    """
    spark = visits.sparkSession
    visits = visits.withColumn("changes", _first_received(F.col("changes")))
    ended = visits.groupBy("device_id").agg(F.array_sort(F.collect_list(F.struct("idle_since", "changes"))).alias("visits"))
    before = read_before(spark, carts, batch_id, CARTS).select("device_id", "products")
    start = F.array(F.coalesce("products", F.array().cast("array<bigint>")))
    # The cart before the first visit, then after each one.
    held = F.aggregate("visits", start, lambda held, v: F.concat(held, F.array(_after(F.element_at(held, -1), v["changes"]))))
    followed = ended.join(before, "device_id", "left").select("device_id", "visits", held.alias("held")).persist()
    try:
        ends = F.arrays_zip(F.col("visits"), F.slice("held", 2, F.size("visits")).alias("left"))
        added = F.exists("v.visits.changes", lambda c: c["event_type"] == "add_to_cart")
        alerts = followed.select("device_id", F.explode(ends).alias("v")).filter((F.size("v.left") > 0) & added)
        alerts.select("device_id", "v.visits.idle_since", F.array_sort("v.left").alias("product_ids")) \
              .write.mode("overwrite").parquet(f"{sink}/batch={batch_id}.parquet")
        left = followed.select("device_id", F.element_at("held", -1).alias("products"))
        merge_changes(left.withColumn("deleted", F.size("products") == 0), carts, "device_id", batch_id)
    finally:
        followed.unpersist()


def start_idle_cart_alerts(raw: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append one row for each cart whose device was silent for over an hour after its last event.

    A cart holds the products added and not removed since the last purchase. A device gets no
    second alert until it has added another product. A visit ends once the watermark is an hour
    past its last event, so an alert needs no further event of the device. Only visits that
    added products can leave a cart to alert for: any other cart was reported before.
    """
    change = F.col("event_type").isin("add_to_cart", "remove_from_cart", "purchase")
    visits = (known_stream(raw).groupBy(F.session_window("event_time", VISIT_GAP), "device_id")
                               .agg(F.max("event_time").alias("idle_since"),
                                    F.collect_list(F.when(change, F.struct("event_time", "event_id", "received_at", "event_type", "product_id"))).alias("changes")))
    carts = f"{checkpoint}__carts"
    return (visits.filter(F.size("changes") > 0).select("device_id", "idle_since", "changes")
                  .writeStream.outputMode("append").foreachBatch(lambda b, i: alert_batch(b, i, sink, carts))
                  .option("checkpointLocation", checkpoint).start())
