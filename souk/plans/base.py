"""Building blocks most jobs start from: clean events and current purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import (KNOWN_EVENT_TYPES, REVENUE_STATUSES, goods_cents,
                                    is_json_object, norm_event_type, top_category, utc_date)
from souk.operators.dedup import first_per_key


def clean_events(site_events: DataFrame, require_json_props: bool = False) -> DataFrame:
    """Site events of a known type (trimmed, lower-cased), one row per event_id.

    Replays and exact repeats share an event_id; the copy received first is kept.
    With ``require_json_props``, rows whose props is set but is not a JSON object
    are rejected as well.
    """
    ev = site_events.withColumn("event_type", norm_event_type("event_type")) \
                    .filter(F.col("event_type").isin(*KNOWN_EVENT_TYPES))
    if require_json_props:
        ev = ev.filter(F.col("props").isNull() | is_json_object("props"))
    return first_per_key(ev, ["event_id"], [F.col("received_at").asc()])


def current_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase_id: the version with the greatest updated_at."""
    return first_per_key(purchases, ["purchase_id"], [F.col("updated_at").desc()])


def revenue_purchases(purchases: DataFrame, with_shopper: bool = False) -> DataFrame:
    """Current purchases with status paid or shipped, with their goods_cents."""
    cur = current_purchases(purchases).filter(F.col("status").isin(*REVENUE_STATUSES))
    if with_shopper:
        cur = cur.filter(F.col("shopper_id").isNotNull())
    return cur.withColumn("goods_cents", goods_cents("lines"))


def purchase_lines(purchases: DataFrame, valid_only: bool = True) -> DataFrame:
    """One row per line of each given purchase, with its 1-based ``line_no``.

    Carries the purchase columns; ``amount_cents`` is quantity x unit price.
    """
    lines = purchases.select("*", F.posexplode("lines").alias("__pos", "__line")).drop("lines")
    lines = lines.select(
        "*",
        (F.col("__pos") + 1).alias("line_no"),
        F.col("__line.product_id").alias("product_id"),
        F.col("__line.quantity").alias("quantity"),
        F.col("__line.unit_price_cents").alias("unit_price_cents"),
    ).drop("__pos", "__line")
    lines = lines.withColumn("amount_cents",
                             F.col("quantity").cast("bigint") * F.col("unit_price_cents")) \
                 .withColumn("valid", (F.col("quantity") > 0) & F.col("unit_price_cents").isNotNull())
    if valid_only:
        lines = lines.filter("valid")
    return lines


def product_dim(products: DataFrame) -> DataFrame:
    """product_id with its merchant and normalized top category."""
    return products.select("product_id", "merchant_id", top_category("category_path").alias("top"))
