"""Audiences for mailings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import conform, norm_email, norm_event_type
from souk.operators.dedup import first_per_key
from souk.plans.base import current_purchases
from souk.plans.shoppers import apply_changes
from souk.plans.sql_common import CURRENT
from souk.sources.tables import Tables

LAST_WEEK = dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc)


def cart_reminder_audience(t: Tables, since: dt.datetime = LAST_WEEK) -> DataFrame:
    """Consenting shoppers and the active products that they left in their cart from ``since`` on.

    A product is left if it was added last, not removed, and not bought since. Consent and
    email are those of the shopper's last change.
    """
    cart = first_per_key(t.site_events.withColumn("event_type", norm_event_type())
                                      .filter(F.col("event_type").isin("add_to_cart", "remove_from_cart")),
                         ["event_id"], [F.col("received_at")])
    pair = ["shopper_id", "product_id"]
    # The last event decides, so pairs without one in the period need no look at older events.
    left = first_per_key(cart.filter((F.col("event_time") >= F.lit(since)) & F.col("shopper_id").isNotNull()
                                     & F.col("product_id").isNotNull()),
                         pair, [F.desc("event_time"), F.desc("event_id")]) \
        .filter(F.col("event_type") == "add_to_cart").select(*pair, F.col("event_time").alias("added_at"))
    bought = current_purchases(t.purchases).filter((F.col("status") != "cancelled") & (F.col("placed_at") >= F.lit(since))) \
        .select("shopper_id", "placed_at", F.explode("lines.product_id").alias("product_id")) \
        .groupBy(*pair).agg(F.max("placed_at").alias("bought_at"))
    people = apply_changes(t.shoppers, t.shopper_updates).filter("marketing_opt_in") \
        .select("shopper_id", norm_email().alias("email")).filter(F.col("email").isNotNull())
    out = (left.join(bought, pair, "left").filter(F.col("bought_at").isNull() | (F.col("bought_at") < F.col("added_at")))
               .join(people, "shopper_id").join(t.products.filter("active").select("product_id", "title"), "product_id"))
    return conform(out, "shopper_id bigint, product_id bigint, email string, title string, added_at timestamp")


CART_REMINDER_AUDIENCE_SQL = "WITH " + CURRENT + """,
ev AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, lower(trim(event_type)) AS kind, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
         FROM site_events WHERE lower(trim(event_type)) IN ('add_to_cart', 'remove_from_cart'))
       WHERE rn = 1 AND shopper_id IS NOT NULL AND product_id IS NOT NULL),
l AS (SELECT shopper_id, product_id, arg_max(kind, (event_time, event_id)) AS kind, max(event_time) AS added_at
      FROM ev GROUP BY 1, 2),
c AS (SELECT shopper_id, arg_max(struct_pack(op, email, ok := marketing_opt_in), (changed_at, change_id)) AS c
      FROM shopper_updates GROUP BY 1),
p AS (SELECT shopper_id, email, marketing_opt_in AS ok FROM shoppers WHERE shopper_id NOT IN (SELECT shopper_id FROM c)
      UNION ALL SELECT shopper_id, c.email, c.ok FROM c WHERE c.op <> 'delete')
SELECT l.shopper_id, l.product_id, lower(trim(p.email)) AS email, products.title, l.added_at
FROM l JOIN p USING (shopper_id) JOIN products USING (product_id)
WHERE l.kind = 'add_to_cart' AND l.added_at >= TIMESTAMPTZ '2026-03-25 00:00:00+00' AND p.ok AND trim(p.email) <> ''
  AND products.active AND NOT EXISTS (
    SELECT 1 FROM cur WHERE cur.shopper_id = l.shopper_id AND cur.placed_at >= l.added_at AND cur.status <> 'cancelled'
      AND list_contains(list_transform(cur.lines, lambda x: x.product_id), l.product_id))
"""
