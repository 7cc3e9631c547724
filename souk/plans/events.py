"""Click-stream analytics over clean site events.

Clean events have a known type (trimmed, lower-cased) and one row per
event_id, the copy received first. Sessions split a device's events at idle
gaps of more than 30 minutes of event time, so late arrival never changes
them.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from souk.functions.columns import conform, norm_event_type, seconds_between, utc_date
from souk.operators.carry import carry_last, order_key
from souk.operators.dedup import first_per_key
from souk.operators.joins import left_join_spread
from souk.operators.percentiles import exact_percentiles
from souk.operators.sessions import sessionize
from souk.operators.sketches import heavy_hitters
from souk.plans.base import clean_events
from souk.plans.sql_common import CLEAN_EVENTS, utc_day
from souk.session import use_utc
from souk.sources.tables import Tables

SESSION_GAP_SECONDS = 30 * 60


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


def sessionized_events(site_events: DataFrame) -> DataFrame:
    """Clean events, each tagged with the start of its device session."""
    return sessionize(clean_events(site_events), "device_id", "event_time", "event_id",
                      SESSION_GAP_SECONDS)


_SESSIONS_SQL = "WITH " + CLEAN_EVENTS + """,
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS new_session
      FROM clean WINDOW w AS (PARTITION BY device_id ORDER BY event_time, event_id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY device_id ORDER BY event_time, event_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
se AS (SELECT *, min(event_time) OVER (PARTITION BY device_id, sid) AS session_start FROM s)"""


def sessionize_events(site_events: DataFrame) -> DataFrame:
    ev = sessionized_events(site_events)
    order = F.struct("event_time", "event_id")
    out = ev.groupBy("device_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count("*").alias("n_events"),
        F.count(F.when(F.col("event_type") == "product_view", 1)).alias("n_product_views"),
        F.max_by("shopper_id", F.when(F.col("shopper_id").isNotNull(), order)).alias("shopper_id"),
        F.min_by("url", order).alias("landing_url"),
        F.max(F.col("event_type") == "purchase").alias("converted"))
    return conform(out, "device_id string, session_start timestamp, session_end timestamp, "
                        "n_events bigint, n_product_views bigint, shopper_id bigint, "
                        "landing_url string, converted boolean")


def sessionize_events_job(spark: SparkSession, root: str) -> DataFrame:
    return sessionize_events(_tables(spark, root).site_events)


SESSIONIZE_EVENTS_SQL = _SESSIONS_SQL + """
SELECT device_id, session_start, max(event_time) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'product_view') AS n_product_views,
       arg_max(shopper_id, (event_time, event_id)) FILTER (WHERE shopper_id IS NOT NULL) AS shopper_id,
       arg_min(url, (event_time, event_id)) AS landing_url,
       bool_or(event_type = 'purchase') AS converted
FROM se GROUP BY 1, 2
"""


def landing_path(url: str | F.Column) -> F.Column:
    """URL path, lower-cased, query dropped, product pages grouped as '/p/*'."""
    u = F.col(url) if isinstance(url, str) else url
    path = F.lower(F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1))
    path = F.when(path == "", F.lit("/")).otherwise(path)
    return F.regexp_replace(path, r"^/p/[^/]+$", "/p/*")


def bounce_rate_by_landing_page(site_events: DataFrame) -> DataFrame:
    ev = sessionized_events(site_events)
    sess = ev.groupBy("device_id", "session_start").agg(
        F.min_by("url", F.struct("event_time", "event_id")).alias("url"),
        F.count("*").alias("n"))
    out = (sess.withColumn("landing_path", landing_path("url"))
               .groupBy("landing_path")
               .agg(F.count("*").alias("sessions"), F.count(F.when(F.col("n") == 1, 1)).alias("bounces"))
               .withColumn("bounce_rate", F.col("bounces") / F.col("sessions")))
    return conform(out, "landing_path string, sessions bigint, bounces bigint, bounce_rate double")


def bounce_rate_by_landing_page_job(spark: SparkSession, root: str) -> DataFrame:
    return bounce_rate_by_landing_page(_tables(spark, root).site_events)


BOUNCE_RATE_BY_LANDING_PAGE_SQL = _SESSIONS_SQL + """,
sess AS (SELECT device_id, session_start, arg_min(url, (event_time, event_id)) AS url, count(*) AS n
         FROM se GROUP BY 1, 2),
lp AS (SELECT *, lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1)) AS p FROM sess),
lp2 AS (SELECT *, regexp_replace(CASE WHEN p = '' THEN '/' ELSE p END, '^/p/[^/]+$', '/p/*') AS landing_path FROM lp)
SELECT landing_path, count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS bounces,
       count(*) FILTER (WHERE n = 1) / count(*) AS bounce_rate
FROM lp2 GROUP BY 1
"""


def checkout_funnel(site_events: DataFrame) -> DataFrame:
    """Sessions reaching view -> cart -> checkout -> purchase, in that order, per start day.

    Of a session's views only the first matters, so a crawler's views shrink to one row
    before the session's steps are put in order.
    """
    ev = sessionized_events(site_events).select("device_id", "session_start", "event_type",
                                                F.struct("event_time", "event_id").alias("pos"))
    sess = ["device_id", "session_start"]
    first_view = ev.groupBy(*sess).agg(F.min(F.when(F.col("event_type") == "product_view", F.col("pos"))).alias("pos"))
    steps = (first_view.withColumn("event_type", F.lit("product_view"))
                       .unionByName(ev.filter(F.col("event_type").isin("add_to_cart", "checkout_start", "purchase"))))
    so_far = Window.partitionBy(*sess).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.col("pos").isNotNull()
    names = {"product_view": "viewed", "add_to_cart": "carted", "checkout_start": "checked_out", "purchase": "purchased"}
    for kind, name in names.items():
        steps = steps.withColumn(name, F.max((F.col("event_type") == kind) & reached).over(so_far))
        reached = F.col(name)
    sessions = steps.groupBy(*sess).agg(*[F.max(n).alias(n) for n in names.values()])
    out = sessions.groupBy(utc_date("session_start").alias("day")).agg(
        F.count("*").alias("sessions"), *[F.count_if(n).alias(n) for n in names.values()])
    return conform(out, "day date, sessions bigint, viewed bigint, carted bigint, "
                        "checked_out bigint, purchased bigint")


def checkout_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return checkout_funnel(_tables(spark, root).site_events)


CHECKOUT_FUNNEL_SQL = _SESSIONS_SQL + """,
s1 AS (SELECT device_id, session_start, min((event_time, event_id)) AS p FROM se
       WHERE event_type = 'product_view' GROUP BY 1, 2),
s2 AS (SELECT se.device_id, se.session_start, min((event_time, event_id)) AS p FROM se
       JOIN s1 USING (device_id, session_start)
       WHERE event_type = 'add_to_cart' AND (event_time, event_id) > s1.p GROUP BY 1, 2),
s3 AS (SELECT se.device_id, se.session_start, min((event_time, event_id)) AS p FROM se
       JOIN s2 USING (device_id, session_start)
       WHERE event_type = 'checkout_start' AND (event_time, event_id) > s2.p GROUP BY 1, 2),
s4 AS (SELECT se.device_id, se.session_start, min((event_time, event_id)) AS p FROM se
       JOIN s3 USING (device_id, session_start)
       WHERE event_type = 'purchase' AND (event_time, event_id) > s3.p GROUP BY 1, 2),
sess AS (SELECT DISTINCT device_id, session_start FROM se)
SELECT CAST(timezone('UTC', sess.session_start) AS DATE) AS day, count(*) AS sessions,
       count(s1.p) AS viewed, count(s2.p) AS carted, count(s3.p) AS checked_out,
       count(s4.p) AS purchased
FROM sess LEFT JOIN s1 USING (device_id, session_start) LEFT JOIN s2 USING (device_id, session_start)
     LEFT JOIN s3 USING (device_id, session_start) LEFT JOIN s4 USING (device_id, session_start)
GROUP BY 1
"""


def last_view_before_purchase(site_events: DataFrame) -> DataFrame:
    """As-of match of each purchase event to the device's latest earlier product view."""
    ev = clean_events(site_events).filter(F.col("event_type").isin("product_view", "purchase"))
    # At equal times a purchase sorts before views, so only strictly earlier views count;
    # among views at one instant the larger event_id comes last.
    ev = (ev.withColumn("__t", order_key("event_time"))
            .withColumn("__kind", F.when(F.col("event_type") == "purchase", 0).otherwise(1)))
    view = F.when(F.col("event_type") == "product_view",
                  F.struct(F.col("product_id").alias("product_id"),
                           F.col("event_time").alias("view_time")))
    ev = carry_last(ev, "device_id", "__t", ["__kind", "event_id"], view, "__last")
    out = (ev.filter(F.col("event_type") == "purchase")
             .withColumn("last_viewed_product", F.col("__last.product_id"))
             .withColumn("seconds_since_view", seconds_between("event_time", "__last.view_time")))
    return conform(out, "event_id bigint, device_id string, event_time timestamp, "
                        "purchase_id bigint, last_viewed_product bigint, seconds_since_view double")


def last_view_before_purchase_job(spark: SparkSession, root: str) -> DataFrame:
    return last_view_before_purchase(_tables(spark, root).site_events)


LAST_VIEW_BEFORE_PURCHASE_SQL = "WITH " + CLEAN_EVENTS + """,
pu AS (SELECT * FROM clean WHERE event_type = 'purchase'),
v AS (SELECT * FROM clean WHERE event_type = 'product_view'),
m AS (SELECT pu.event_id, arg_max_null(v.product_id, (v.event_time, v.event_id)) AS product_id,
             max(v.event_time) AS vt
      FROM pu JOIN v ON v.device_id = pu.device_id AND v.event_time < pu.event_time GROUP BY 1)
SELECT pu.event_id, pu.device_id, pu.event_time, pu.purchase_id, m.product_id AS last_viewed_product,
       (epoch_us(pu.event_time) - epoch_us(m.vt)) / 1e6 AS seconds_since_view
FROM pu LEFT JOIN m USING (event_id)
"""


def utm_source(url: str | F.Column) -> F.Column:
    """Value of the utm_source query parameter, as given; null when absent."""
    u = F.col(url) if isinstance(url, str) else url
    query = F.regexp_extract(u, r"\?([^#]*)", 1)
    has = F.regexp_like(query, F.lit(r"(^|&)utm_source="))
    return F.when(has, F.regexp_extract(query, r"(?:^|&)utm_source=([^&]*)", 1))


def utm_attribution(site_events: DataFrame, lookback_days: int = 7) -> DataFrame:
    """First- and last-touch credit of purchase events to utm sources of the last 7 days.

    Both touches are as-of lookups on the device's time line: the last touch
    is the latest touch at or before the purchase, the first touch is the
    earliest touch at or after (purchase time - 7 days). Neither pairs
    purchases with touches, so a busy device never multiplies rows.
    """
    look = lookback_days * 86_400_000_000
    ev = clean_events(site_events).withColumn("src", utm_source("url")) \
                                  .withColumn("__t", order_key("event_time"))
    touches = ev.filter(F.col("src").isNotNull()).select(
        "device_id", "__t", "event_id", "src", F.lit(0).alias("__kind"), F.lit(None).cast("long").alias("__pid"))
    buys = ev.filter(F.col("event_type") == "purchase").select(
        "device_id", "__t", "event_id", F.lit(None).cast("string").alias("src"),
        F.lit(1).alias("__kind"), F.col("event_id").alias("__pid"))
    touch = F.when(F.col("__kind") == 0, F.struct(F.col("src").alias("src"), F.col("__t").alias("tt")))

    # Last touch: scan forward; at one instant touches come before the purchase.
    fwd = touches.unionByName(buys)
    last = carry_last(fwd, "device_id", "__t", ["__kind", "event_id"], touch, "__hit")
    last = (last.filter(F.col("__kind") == 1)
                .select("__pid", F.when(F.col("__hit.tt") >= F.col("__t") - F.lit(look),
                                        F.col("__hit.src")).alias("src")))

    # First touch: scan backward from (purchase time - lookback); at one instant touches come
    # first, smaller event_id last, so the carried touch is the earliest at or after the bound.
    back = touches.select("device_id", (-F.col("__t")).alias("__t"), "__kind",
                          (-F.col("event_id")).alias("__id"), "src", "__pid") \
                  .unionByName(buys.select("device_id", (-(F.col("__t") - F.lit(look))).alias("__t"),
                                           "__kind", (-F.col("event_id")).alias("__id"), "src",
                                           "__pid", F.col("__t").alias("__pt")),
                               allowMissingColumns=True)
    touch_back = F.when(F.col("__kind") == 0, F.struct(F.col("src").alias("src"),
                                                       (-F.col("__t")).alias("tt")))
    first = carry_last(back, "device_id", "__t", ["__kind", "__id"], touch_back, "__hit")
    first = (first.filter(F.col("__kind") == 1)
                  .select("__pid", F.when(F.col("__hit.tt") <= F.col("__pt"),
                                          F.col("__hit.src")).alias("src")))
    credit = (last.withColumn("model", F.lit("last"))
                  .unionByName(first.withColumn("model", F.lit("first")))
                  .withColumn("utm_source", F.coalesce("src", F.lit("(direct)"))))
    out = credit.groupBy("utm_source", "model").agg(F.count("*").alias("purchases"))
    return conform(out, "utm_source string, model string, purchases bigint")


def utm_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    return utm_attribution(_tables(spark, root).site_events)


UTM_ATTRIBUTION_SQL = "WITH " + CLEAN_EVENTS + """,
t AS (SELECT device_id, event_time, event_id,
             CASE WHEN regexp_matches(regexp_extract(url, '\\?([^#]*)', 1), '(^|&)utm_source=')
                  THEN regexp_extract(regexp_extract(url, '\\?([^#]*)', 1), '(?:^|&)utm_source=([^&]*)', 1) END AS src
      FROM clean),
touch AS (SELECT * FROM t WHERE src IS NOT NULL),
pu AS (SELECT * FROM clean WHERE event_type = 'purchase'),
m AS (SELECT pu.event_id, arg_min(touch.src, (touch.event_time, touch.event_id)) AS first_src,
             arg_max(touch.src, (touch.event_time, touch.event_id)) AS last_src
      FROM pu JOIN touch ON touch.device_id = pu.device_id
       AND touch.event_time BETWEEN pu.event_time - INTERVAL 7 DAY AND pu.event_time
      GROUP BY 1),
c AS (SELECT coalesce(m.first_src, '(direct)') AS s, 'first' AS model FROM pu LEFT JOIN m USING (event_id)
      UNION ALL
      SELECT coalesce(m.last_src, '(direct)') AS s, 'last' AS model FROM pu LEFT JOIN m USING (event_id))
SELECT s AS utm_source, model, count(*) AS purchases FROM c GROUP BY 1, 2
"""


def url_host_path_stats(site_events: DataFrame) -> DataFrame:
    ev = clean_events(site_events)
    u = F.col("url")
    host = F.lower(F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:]*)", 1))
    path = F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    section = F.lower(F.regexp_extract(path, r"^/([^/]*)", 1))
    ev = ev.select("device_id", host.alias("host"), section.alias("section"),
                   utm_source("url").isNotNull().alias("utm"))
    out = ev.groupBy("host", "section").agg(
        F.count("*").alias("n_events"), F.countDistinct("device_id").alias("n_devices"),
        F.count(F.when(F.col("utm"), 1)).alias("n_with_utm"))
    return conform(out, "host string, section string, n_events bigint, n_devices bigint, "
                        "n_with_utm bigint")


def url_host_path_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return url_host_path_stats(_tables(spark, root).site_events)


URL_HOST_PATH_STATS_SQL = "WITH " + CLEAN_EVENTS + """,
u AS (SELECT device_id, lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#:]*)', 1)) AS host,
             lower(regexp_extract(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1), '^/([^/]*)', 1)) AS section,
             regexp_matches(regexp_extract(url, '\\?([^#]*)', 1), '(^|&)utm_source=') AS utm
      FROM clean)
SELECT host, section, count(*) AS n_events, count(DISTINCT device_id) AS n_devices,
       count(*) FILTER (WHERE utm) AS n_with_utm
FROM u GROUP BY 1, 2
"""


def product_view_counts(site_events: DataFrame) -> DataFrame:
    ev = clean_events(site_events).filter(
        F.col("product_id").isNotNull() & F.col("event_type").isin("product_view", "add_to_cart"))
    is_view = F.col("event_type") == "product_view"
    out = (ev.groupBy("product_id", utc_date("event_time").alias("day"))
             .agg(F.count(F.when(is_view, 1)).alias("views"),
                  F.count(F.when(~is_view, 1)).alias("cart_adds"),
                  F.countDistinct(F.when(is_view, F.col("device_id"))).alias("viewers"))
             .withColumn("view_to_cart", F.when(F.col("views") > 0,
                                                F.col("cart_adds") / F.col("views"))))
    return conform(out, "product_id bigint, day date, views bigint, cart_adds bigint, "
                        "viewers bigint, view_to_cart double")


def product_view_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return product_view_counts(_tables(spark, root).site_events)


PRODUCT_VIEW_COUNTS_SQL = "WITH " + CLEAN_EVENTS + f"""
SELECT product_id, {utc_day('event_time')} AS day,
       count(*) FILTER (WHERE event_type = 'product_view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       count(DISTINCT device_id) FILTER (WHERE event_type = 'product_view') AS viewers,
       CASE WHEN count(*) FILTER (WHERE event_type = 'product_view') > 0
            THEN count(*) FILTER (WHERE event_type = 'add_to_cart') / count(*) FILTER (WHERE event_type = 'product_view') END AS view_to_cart
FROM clean WHERE product_id IS NOT NULL AND event_type IN ('product_view', 'add_to_cart')
GROUP BY 1, 2
"""


def events_enriched(site_events: DataFrame, products: DataFrame, merchants: DataFrame,
                    shoppers: DataFrame, markets: DataFrame) -> DataFrame:
    """Every clean event with its product, merchant, shopper and market.

    Joins on product_id meet the hot product; adaptive execution splits its
    oversized shuffle partition (skew join) instead of one task taking it all.
    Events without a product, merchant or shopper are spread by event_id.
    Markets is a fixed 12-row table and is broadcast.
    """
    ev = clean_events(site_events)
    prods = products.select("product_id", "merchant_id", "title")
    merch = merchants.select("merchant_id", F.trim("legal_name").alias("legal_name"))
    shop = shoppers.select("shopper_id", F.col("market_id").alias("shopper_market_id"))
    mk = F.broadcast(markets.select("market_id", "code", "tz_name"))
    out = left_join_spread(ev, prods, "product_id", "event_id")
    out = left_join_spread(out, merch, "merchant_id", "event_id")
    out = left_join_spread(out, shop, "shopper_id", "event_id")
    out = (out.join(mk, "market_id", "left")
             .withColumn("local_time", F.from_utc_timestamp("event_time", F.col("tz_name"))
                         .cast("timestamp_ntz")))
    return conform(out, "event_id bigint, event_time timestamp, event_type string, "
                        "device_id string, product_id bigint, merchant_id bigint, title string, "
                        "legal_name string, shopper_id bigint, shopper_market_id int, "
                        "market_id int, code string, local_time timestamp_ntz")


def events_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return events_enriched(t.site_events, t.products, t.merchants, t.shoppers, t.markets)


EVENTS_ENRICHED_SQL = "WITH " + CLEAN_EVENTS + """
SELECT e.event_id, e.event_time, e.event_type, e.device_id, e.product_id, p.merchant_id, p.title,
       trim(m.legal_name) AS legal_name, e.shopper_id, s.market_id AS shopper_market_id,
       e.market_id, mk.code, timezone(mk.tz_name, e.event_time) AS local_time
FROM clean e LEFT JOIN products p USING (product_id) LEFT JOIN merchants m ON m.merchant_id = p.merchant_id
     LEFT JOIN shoppers s ON s.shopper_id = e.shopper_id LEFT JOIN markets mk ON mk.market_id = e.market_id
"""


BOT_AGENT_PATTERN = r"(?i)(bot|crawler|spider)"


def bot_devices(site_events: DataFrame, max_per_minute: int = 60) -> DataFrame:
    ev = clean_events(site_events).withColumn(
        "minute", F.date_trunc("minute", "event_time"))
    per_minute = ev.groupBy("device_id", "minute").agg(F.count("*").alias("c"))
    rate = per_minute.groupBy("device_id").agg(F.max("c").alias("max_per_minute"))
    dev = ev.groupBy("device_id").agg(
        F.count("*").alias("n_events"),
        F.max(F.regexp_like("user_agent", F.lit(BOT_AGENT_PATTERN))).alias("agent_flag"))
    out = (dev.join(rate, "device_id")
              .withColumn("agent_flag", F.coalesce("agent_flag", F.lit(False)))
              .withColumn("is_bot", F.col("agent_flag") | (F.col("max_per_minute") > max_per_minute))
              .filter("is_bot"))
    return conform(out, "device_id string, n_events bigint, max_per_minute bigint, "
                        "agent_flag boolean, is_bot boolean")


def bot_devices_job(spark: SparkSession, root: str) -> DataFrame:
    return bot_devices(_tables(spark, root).site_events)


BOT_DEVICES_SQL = "WITH " + CLEAN_EVENTS + """,
pm AS (SELECT device_id, date_trunc('minute', timezone('UTC', event_time)) AS mi, count(*) AS c FROM clean GROUP BY 1, 2),
r AS (SELECT device_id, max(c) AS max_per_minute FROM pm GROUP BY 1),
d AS (SELECT device_id, count(*) AS n_events,
             coalesce(bool_or(regexp_matches(user_agent, '(bot|crawler|spider)', 'i')), false) AS agent_flag
      FROM clean GROUP BY 1)
SELECT device_id, n_events, max_per_minute, agent_flag, agent_flag OR max_per_minute > 60 AS is_bot
FROM d JOIN r USING (device_id) WHERE agent_flag OR max_per_minute > 60
"""


def local_hour_activity(site_events: DataFrame, markets: DataFrame) -> DataFrame:
    ev = clean_events(site_events).join(F.broadcast(markets.select("market_id", "tz_name")),
                                        "market_id")
    local = F.from_utc_timestamp("event_time", F.col("tz_name"))
    ev = ev.select("market_id", "device_id",
                   ((F.dayofweek(local) + 5) % 7 + 1).alias("weekday"),
                   F.hour(local).alias("hour"))
    out = ev.groupBy("market_id", "weekday", "hour").agg(
        F.count("*").alias("n_events"), F.countDistinct("device_id").alias("n_devices"))
    return conform(out, "market_id int, weekday int, hour int, n_events bigint, n_devices bigint")


def local_hour_activity_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return local_hour_activity(t.site_events, t.markets)


LOCAL_HOUR_ACTIVITY_SQL = "WITH " + CLEAN_EVENTS + """,
l AS (SELECT e.market_id, e.device_id, timezone(m.tz_name, e.event_time) AS lt
      FROM clean e JOIN markets m USING (market_id))
SELECT market_id, CAST(isodow(lt) AS INTEGER) AS weekday, CAST(hour(lt) AS INTEGER) AS hour,
       count(*) AS n_events, count(DISTINCT device_id) AS n_devices
FROM l GROUP BY 1, 2, 3
"""


def event_lateness_profile(site_events: DataFrame) -> DataFrame:
    ev = first_per_key(site_events, ["event_id"], [F.col("received_at").asc()])
    ev = ev.select(utc_date("event_time").alias("day"),
                   seconds_between("received_at", "event_time").alias("lateness"))
    pct = exact_percentiles(ev, ["day"], "lateness", [50, 99])
    agg = ev.groupBy("day").agg(
        F.max("lateness").alias("max_lateness"),
        F.count(F.when(F.col("lateness") > 3600, 1)).alias("late_1h"),
        F.count(F.when(F.col("lateness") > 86400, 1)).alias("late_1d"))
    out = pct.withColumnRenamed("n", "n_events").join(agg, "day")
    return conform(out, "day date, n_events bigint, p50 double, p99 double, max_lateness double, "
                        "late_1h bigint, late_1d bigint")


def event_lateness_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return event_lateness_profile(_tables(spark, root).site_events)


EVENT_LATENESS_PROFILE_SQL = f"""
WITH d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) rn
                                        FROM site_events) WHERE rn = 1),
l AS (SELECT {utc_day('event_time')} AS day, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lateness FROM d)
SELECT day, count(*) AS n_events,
       list_sort(list(lateness))[CAST(ceil(50 * count(*) / 100.0) AS INTEGER)] AS p50,
       list_sort(list(lateness))[CAST(ceil(99 * count(*) / 100.0) AS INTEGER)] AS p99,
       max(lateness) AS max_lateness,
       count(*) FILTER (WHERE lateness > 3600) AS late_1h,
       count(*) FILTER (WHERE lateness > 86400) AS late_1d
FROM l GROUP BY 1
"""


JSON_TYPES = ("string", "number", "boolean", "object", "array", "null")


def _json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _key_paths(text):
    if text is None:
        return [("<null>", None)]
    try:
        obj = json.loads(text)
    except ValueError:
        return [("<invalid>", None)]
    if not isinstance(obj, dict):
        return [("<invalid>", None)]
    found = set()
    stack = [("", obj)]
    while stack:
        prefix, node = stack.pop()
        for k, v in node.items():
            path = f"{prefix}{k}"
            found.add((path, _json_type(v)))
            if isinstance(v, dict):
                stack.append((path + ".", v))
    return sorted(found)


@pandas_udf(ArrayType(StructType([StructField("key_path", StringType()),
                                     StructField("json_type", StringType())])))
def json_key_paths(props: pd.Series) -> pd.Series:
    """Distinct (key path, JSON type) pairs of a JSON object; nested keys joined by '.'."""
    return props.map(lambda t: [{"key_path": p, "json_type": ty} for p, ty in _key_paths(t)])


def props_schema_inventory(site_events: DataFrame) -> DataFrame:
    """Rows per event type, key path and JSON type.

    Props of one schema have the same paths, so rows are counted by schema first and only
    one example of each is taken apart. Text without a schema (invalid JSON) stands for itself.
    """
    shape = F.coalesce(F.schema_of_variant(F.try_parse_json("props")), F.concat(F.lit("invalid "), "props"))
    shapes = site_events.groupBy(norm_event_type("event_type").alias("event_type"), shape.alias("shape")) \
                        .agg(F.count("*").alias("n"), F.min("props").alias("example"))
    out = shapes.select("event_type", "n", F.explode(json_key_paths("example")).alias("k")) \
                .groupBy("event_type", "k.key_path", "k.json_type").agg(F.sum("n").alias("n_rows"))
    return conform(out, "event_type string, key_path string, json_type string, n_rows bigint")


def props_schema_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return props_schema_inventory(_tables(spark, root).site_events)


def cart_abandonment(site_events: DataFrame) -> DataFrame:
    ev = sessionized_events(site_events)
    sess = ["device_id", "session_start"]
    flags = ev.groupBy(*sess).agg(
        F.max(F.col("event_type") == "add_to_cart").alias("carted"),
        F.max(F.col("event_type") == "purchase").alias("bought"))
    abandoned = flags.filter(F.col("carted") & ~F.col("bought")).select(*sess)
    per = (ev.filter(F.col("event_type").isin("add_to_cart", "remove_from_cart"))
             .groupBy(*sess, "product_id")
             .agg(F.count(F.when(F.col("event_type") == "add_to_cart", 1)).alias("adds"),
                  F.count(F.when(F.col("event_type") == "remove_from_cart", 1)).alias("removes"))
             .filter(F.col("adds") > 0))
    out = per.join(abandoned, sess)
    return conform(out, "device_id string, session_start timestamp, product_id bigint, "
                        "adds bigint, removes bigint")


def cart_abandonment_job(spark: SparkSession, root: str) -> DataFrame:
    return cart_abandonment(_tables(spark, root).site_events)


CART_ABANDONMENT_SQL = _SESSIONS_SQL + """,
ab AS (SELECT device_id, session_start FROM se GROUP BY 1, 2
       HAVING bool_or(event_type = 'add_to_cart') AND NOT bool_or(event_type = 'purchase')),
per AS (SELECT device_id, session_start, product_id,
               count(*) FILTER (WHERE event_type = 'add_to_cart') AS adds,
               count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removes
        FROM se WHERE event_type IN ('add_to_cart', 'remove_from_cart') GROUP BY 1, 2, 3)
SELECT per.* FROM per JOIN ab USING (device_id, session_start) WHERE adds > 0
"""


# Keep-fraction per event type for the stratified sample.
SAMPLE_FRACTIONS = {"purchase": 1.0, "checkout_start": 0.5}
DEFAULT_SAMPLE_FRACTION = 0.01


def stratified_event_sample(site_events: DataFrame, seed: int = 42,
                            fractions: dict[str, float] | None = None,
                            default: float = DEFAULT_SAMPLE_FRACTION) -> DataFrame:
    """Each clean event kept independently with its type's fraction.

    The keep decision is a seeded hash of the event_id mapped to [0, 1), so
    the same seed and input give the same sample however the input is split.
    """
    fractions = SAMPLE_FRACTIONS if fractions is None else fractions
    ev = clean_events(site_events)
    frac = F.lit(default)
    for kind, f in fractions.items():
        frac = F.when(F.col("event_type") == kind, F.lit(f)).otherwise(frac)
    u = (F.pmod(F.xxhash64(F.col("event_id"), F.lit(seed)), F.lit(1 << 53)).cast("double")
         / float(1 << 53))
    out = ev.filter(u < frac)
    return conform(out, "event_id bigint, event_time timestamp, event_type string, "
                        "device_id string, product_id bigint")


def stratified_event_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return stratified_event_sample(_tables(spark, root).site_events)


def approx_distinct_devices(site_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct devices per market and day from a HyperLogLog++ sketch (map-side merged)."""
    ev = clean_events(site_events)
    out = ev.groupBy("market_id", utc_date("event_time").alias("day")).agg(
        F.approx_count_distinct("device_id", rsd).alias("approx_devices"))
    return conform(out, "market_id int, day date, approx_devices bigint")


def approx_distinct_devices_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_devices(_tables(spark, root).site_events)


def heavy_hitter_products(site_events: DataFrame, share: float = 0.01,
                          eps: float = 0.001) -> DataFrame:
    """Products with at least ``share`` of all product views, from a Misra-Gries summary."""
    views = clean_events(site_events).filter(
        (F.col("event_type") == "product_view") & F.col("product_id").isNotNull())
    out = heavy_hitters(views, "product_id", share, eps).withColumnRenamed("est", "est_views")
    return conform(out, "product_id bigint, est_views bigint")


def heavy_hitter_products_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_products(_tables(spark, root).site_events)


def device_platform(user_agent: str) -> F.Column:
    """android, ios or web, by what the user agent names."""
    agent = F.lower(user_agent)
    return (F.when(agent.contains("android"), "android")
             .when(agent.rlike(r"iphone|ipad|\(ios\)"), "ios").otherwise("web"))


def session_attribution_by_channel(site_events: DataFrame) -> DataFrame:
    """Sessions and conversion per marketing source and device platform.

    A session belongs to the first source named in its urls, and to the platform it began on.
    """
    source = F.regexp_extract(F.regexp_extract("url", r"\?([^#]*)", 1), r"(?:^|&)utm_source=([^&]+)", 1)
    pos = F.struct("event_time", "event_id")
    sessions = sessionized_events(site_events).withColumn("source", source).groupBy("device_id", "session_start").agg(
        F.min_by("source", F.when(F.col("source") != "", pos)).alias("source"),
        F.min_by("user_agent", pos).alias("agent"),
        F.max(F.col("event_type") == "purchase").alias("bought"))
    out = (sessions.groupBy(F.coalesce("source", F.lit("(direct)")).alias("utm_source"),
                            device_platform("agent").alias("platform"))
                   .agg(F.count("*").alias("sessions"), F.count_if("bought").alias("converted"))
                   .withColumn("conversion", F.col("converted") / F.col("sessions")))
    return conform(out, "utm_source string, platform string, sessions bigint, converted bigint, conversion double")


def session_attribution_by_channel_job(spark: SparkSession, root: str) -> DataFrame:
    return session_attribution_by_channel(_tables(spark, root).site_events)


SESSION_ATTRIBUTION_BY_CHANNEL_SQL = _SESSIONS_SQL + """,
u AS (SELECT *, nullif(regexp_extract(regexp_extract(url, '\\?([^#]*)', 1), '(?:^|&)utm_source=([^&]+)', 1), '') AS src
      FROM se),
sess AS (SELECT arg_min(src, (event_time, event_id)) FILTER (WHERE src IS NOT NULL) AS src,
                lower(arg_min(user_agent, (event_time, event_id))) AS agent, bool_or(event_type = 'purchase') AS bought
         FROM u GROUP BY device_id, session_start)
SELECT coalesce(src, '(direct)') AS utm_source,
       CASE WHEN contains(agent, 'android') THEN 'android'
            WHEN contains(agent, 'iphone') OR contains(agent, 'ipad') OR contains(agent, '(ios)') THEN 'ios'
            ELSE 'web' END AS platform,
       count(*) AS sessions, count(*) FILTER (WHERE bought) AS converted,
       count(*) FILTER (WHERE bought) / count(*) AS conversion
FROM sess GROUP BY 1, 2
"""
