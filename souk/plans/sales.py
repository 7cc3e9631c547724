"""Revenue and order reports over current purchases.

Every report starts from the current version of each purchase (latest
``updated_at``) and values it by its valid lines (quantity > 0, known price),
in the purchase currency's minor units.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.columns import (category_parts, conform, goods_cents, month_start,
                                    top_category, utc_date, valid_units, week_start)
from souk.operators.percentiles import exact_percentiles
from souk.plans.base import current_purchases, purchase_lines, revenue_purchases
from souk.plans.sql_common import CURRENT, GOODS, KEPT, KEPT_LINES, top_of, utc_day, utc_week
from souk.session import use_utc
from souk.sources.tables import Tables

# The reporting period covered by the marketplace tables.
PERIOD_START = dt.date(2026, 1, 1)
PERIOD_END = dt.date(2026, 3, 31)


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


def day_grid(keys: DataFrame, start: dt.date, end: dt.date, out: str = "day") -> DataFrame:
    """Every row of ``keys`` paired with every day from ``start`` to ``end``.

    Built by exploding a date sequence per key row, so no join is needed.
    """
    return keys.withColumn(out, F.explode(F.sequence(F.lit(start), F.lit(end),
                                                     F.expr("INTERVAL 1 DAY"))))


# --------------------------------------------------------------------------
# fx rates


def fx_daily(fx_rates: DataFrame, end: dt.date | None = PERIOD_END) -> DataFrame:
    """Daily rate per currency from its first rate_date to ``end``, last rate carried forward.

    The table has one row per currency and day, so its size is bounded by
    (currencies x days) whatever the size of the facts it is joined to.
    """
    rates = fx_rates.dropDuplicates(["currency", "rate_date"])
    span = rates.groupBy("currency").agg(F.min("rate_date").alias("first"),
                                         F.max("rate_date").alias("last"))
    stop = F.greatest(F.col("last"), F.lit(end)) if end else F.col("last")
    days = span.select("currency", F.explode(F.sequence("first", stop, F.expr("INTERVAL 1 DAY")))
                       .alias("day"))
    if end:
        days = days.filter(F.col("day") <= F.lit(end))
    w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = (days.join(rates.withColumnRenamed("rate_date", "day"), ["currency", "day"], "left")
                  .withColumn("filled", F.col("usd_per_unit").isNull())
                  .withColumn("usd_per_unit", F.last("usd_per_unit", ignorenulls=True).over(w)))
    return filled


def fx_rates_daily_fill(fx_rates: DataFrame, end: dt.date = PERIOD_END) -> DataFrame:
    return conform(fx_daily(fx_rates, end),
                   "currency string, day date, usd_per_unit double, filled boolean")


def fx_rates_daily_fill_job(spark: SparkSession, root: str) -> DataFrame:
    return fx_rates_daily_fill(_tables(spark, root).fx_rates)


FX_RATES_DAILY_FILL_SQL = """
WITH span AS (SELECT currency, min(rate_date) AS first FROM fx_rates GROUP BY currency),
days AS (SELECT currency, CAST(unnest(generate_series(first, DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day
         FROM span)
SELECT d.currency, d.day,
       (SELECT r.usd_per_unit FROM fx_rates r WHERE r.currency = d.currency AND r.rate_date <= d.day
        ORDER BY r.rate_date DESC LIMIT 1) AS usd_per_unit,
       NOT EXISTS (SELECT 1 FROM fx_rates r WHERE r.currency = d.currency AND r.rate_date = d.day) AS filled
FROM days d
"""


def with_usd_rate(df: DataFrame, fx_rates: DataFrame, currency: str, day: str,
                  out: str = "usd_per_unit") -> DataFrame:
    """As-of join: the rate of ``currency`` on the latest rate_date <= ``day``.

    The as-of match becomes an equi-join on (currency, day) against the daily
    filled rate series; days after the last rate use the last rate. The series
    is small and bounded (currencies x days) so it is broadcast.
    """
    daily = fx_daily(fx_rates, end=None)
    last = daily.groupBy("currency").agg(F.max("day").alias("__last"))
    lookup = F.broadcast(daily.select(F.col("currency").alias("__cur"), F.col("day").alias("__day"),
                                      F.col("usd_per_unit").alias(out)))
    lasts = F.broadcast(last.withColumnRenamed("currency", "__cur2"))
    df = df.join(lasts, df[currency] == F.col("__cur2"), "left") \
           .withColumn("__d", F.least(F.col(day), F.col("__last")))
    return (df.join(lookup, (F.col(currency) == F.col("__cur")) & (F.col("__d") == F.col("__day")),
                    "left")
              .drop("__cur", "__day", "__cur2", "__last", "__d"))


# --------------------------------------------------------------------------
# current purchases


def purchases_current(purchases: DataFrame) -> DataFrame:
    """One row per purchase: its latest version, normalized coupon, goods and version count."""
    versions = (purchases.select("purchase_id", "updated_at").dropDuplicates()
                         .groupBy("purchase_id").agg(F.count("*").alias("n_versions")))
    cur = current_purchases(purchases)
    out = (cur.join(versions, "purchase_id")
              .withColumn("coupon_code", F.upper(F.trim("coupon_code")))
              .withColumn("n_lines", F.size("lines"))
              .withColumn("goods_cents", goods_cents("lines")))
    return conform(out, PURCHASES_CURRENT_COLUMNS)


PURCHASES_CURRENT_COLUMNS = (
    "purchase_id bigint, shopper_id bigint, market_id int, placed_at timestamp, "
    "updated_at timestamp, status string, channel string, coupon_code string, currency string, "
    "shipping_cents bigint, n_lines int, goods_cents bigint, n_versions int")


def purchases_current_job(spark: SparkSession, root: str) -> DataFrame:
    return purchases_current(_tables(spark, root).purchases)


PURCHASES_CURRENT_SQL = f"""
WITH {CURRENT},
v AS (SELECT purchase_id, count(DISTINCT updated_at) AS n_versions FROM purchases GROUP BY 1)
SELECT purchase_id, shopper_id, market_id, placed_at, updated_at, status, channel,
       upper(trim(coupon_code)) AS coupon_code, currency, shipping_cents,
       CAST(len(lines) AS INTEGER) AS n_lines, {GOODS} AS goods_cents,
       CAST(v.n_versions AS INTEGER) AS n_versions
FROM cur JOIN v USING (purchase_id)
"""


def purchase_lines_fact(purchases: DataFrame) -> DataFrame:
    """One row per line of each current purchase, invalid lines flagged."""
    lines = purchase_lines(current_purchases(purchases), valid_only=False)
    return conform(lines, PURCHASE_LINES_COLUMNS)


PURCHASE_LINES_COLUMNS = (
    "purchase_id bigint, line_no int, product_id bigint, quantity int, unit_price_cents bigint, "
    "amount_cents bigint, valid boolean, status string, placed_at timestamp, market_id int")


def purchase_lines_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return purchase_lines_fact(_tables(spark, root).purchases)


PURCHASE_LINES_FACT_SQL = f"""
WITH {CURRENT}
SELECT purchase_id, CAST(line_no AS INTEGER) AS line_no, l.product_id, l.quantity,
       l.unit_price_cents, l.quantity::BIGINT * l.unit_price_cents AS amount_cents,
       coalesce(l.quantity > 0 AND l.unit_price_cents IS NOT NULL, false) AS valid,
       status, placed_at, market_id
FROM (SELECT *, unnest(lines) AS l, generate_subscripts(lines, 1) AS line_no FROM cur)
"""


# --------------------------------------------------------------------------
# revenue reports


def revenue_by_market_usd(purchases: DataFrame, fx_rates: DataFrame,
                          markets: DataFrame) -> DataFrame:
    kept = revenue_purchases(purchases).withColumn("day", utc_date("placed_at"))
    kept = with_usd_rate(kept, fx_rates, "currency", "day", "rate")
    kept = kept.withColumn("usd", F.col("goods_cents") / 100.0 * F.col("rate"))
    agg = (kept.groupBy("market_id", month_start("day").alias("month"))
               .agg(F.count("*").alias("n_purchases"), F.sum("goods_cents").alias("local_cents"),
                    F.sum("usd").alias("usd")))
    out = agg.join(F.broadcast(markets.select("market_id", "code")), "market_id", "left")
    return conform(out, "market_id int, code string, month date, n_purchases bigint, "
                        "local_cents bigint, usd double")


def revenue_by_market_usd_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return revenue_by_market_usd(t.purchases, t.fx_rates, t.markets)


REVENUE_BY_MARKET_USD_SQL = f"""
WITH {KEPT},
conv AS (
  SELECT k.market_id, k.goods_cents, {utc_day('k.placed_at')} AS day,
         k.goods_cents / 100.0 * (SELECT r.usd_per_unit FROM fx_rates r
            WHERE r.currency = k.currency AND r.rate_date <= {utc_day('k.placed_at')}
            ORDER BY r.rate_date DESC LIMIT 1) AS usd
  FROM kept k)
SELECT c.market_id, m.code, CAST(date_trunc('month', day) AS DATE) AS month,
       count(*) AS n_purchases, CAST(sum(goods_cents) AS BIGINT) AS local_cents, sum(usd) AS usd
FROM conv c LEFT JOIN markets m USING (market_id)
GROUP BY 1, 2, 3
"""


def _kept_lines_with_products(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Valid lines of revenue purchases joined to their (known) product."""
    lines = purchase_lines(revenue_purchases(purchases))
    prods = products.select("product_id", "merchant_id", top_category("category_path").alias("top"))
    return lines.join(prods, "product_id")


def merchant_category_rollup(purchases: DataFrame, products: DataFrame,
                             merchants: DataFrame) -> DataFrame:
    lines = _kept_lines_with_products(purchases, products)
    lines = lines.drop("market_id").join(merchants.select("merchant_id", "market_id"),
                                         "merchant_id", "left")
    out = (lines.rollup("market_id", "merchant_id", "top")
                .agg(F.sum("amount_cents").alias("revenue_cents"),
                     F.sum("quantity").alias("units"),
                     F.grouping_id().alias("__g")))
    out = out.withColumn("level", F.when(F.col("__g") == 0, 3).when(F.col("__g") == 1, 2)
                                   .when(F.col("__g") == 3, 1).otherwise(0))
    return conform(out, "market_id int, merchant_id bigint, top string, level int, "
                        "revenue_cents bigint, units bigint")


def merchant_category_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return merchant_category_rollup(t.purchases, t.products, t.merchants)


MERCHANT_CATEGORY_ROLLUP_SQL = f"""
WITH {KEPT_LINES},
x AS (SELECT m.market_id, p.merchant_id, {top_of('p.category_path')} AS top, kl.amount_cents, kl.quantity
      FROM klines kl JOIN products p USING (product_id)
      LEFT JOIN merchants m ON m.merchant_id = p.merchant_id)
SELECT market_id, merchant_id, top,
       CAST(3 - (grouping(market_id) + grouping(merchant_id) + grouping(top)) AS INTEGER) AS level,
       CAST(sum(amount_cents) AS BIGINT) AS revenue_cents, CAST(sum(quantity) AS BIGINT) AS units
FROM x GROUP BY ROLLUP (market_id, merchant_id, top)
"""


def market_channel_cube(purchases: DataFrame) -> DataFrame:
    cur = current_purchases(purchases).withColumn("goods", goods_cents("lines"))
    out = (cur.cube("market_id", "channel", "status")
              .agg(F.grouping_id().alias("grouping_id"), F.count("*").alias("n_purchases"),
                   F.sum("goods").alias("goods_cents")))
    return conform(out, "market_id int, channel string, status string, grouping_id int, "
                        "n_purchases bigint, goods_cents bigint")


def market_channel_cube_job(spark: SparkSession, root: str) -> DataFrame:
    return market_channel_cube(_tables(spark, root).purchases)


MARKET_CHANNEL_CUBE_SQL = f"""
WITH {CURRENT}
SELECT market_id, channel, status, CAST(grouping(market_id, channel, status) AS INTEGER) AS grouping_id,
       count(*) AS n_purchases, CAST(sum({GOODS}) AS BIGINT) AS goods_cents
FROM cur GROUP BY CUBE (market_id, channel, status)
"""


def top_products_per_category(purchases: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    lines = _kept_lines_with_products(purchases, products)
    per = lines.groupBy("top", "product_id").agg(F.sum("quantity").alias("units"),
                                                 F.sum("amount_cents").alias("revenue_cents"))
    w = Window.partitionBy("top").orderBy(F.desc("units"), F.desc("revenue_cents"), "product_id")
    out = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return conform(out, "top string, rank int, product_id bigint, units bigint, revenue_cents bigint")


def top_products_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return top_products_per_category(t.purchases, t.products)


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {KEPT_LINES},
per AS (SELECT {top_of('p.category_path')} AS top, kl.product_id, sum(kl.quantity) AS units,
               sum(kl.amount_cents) AS revenue_cents
        FROM klines kl JOIN products p USING (product_id) GROUP BY 1, 2)
SELECT top, CAST(rank AS INTEGER) AS rank, product_id, CAST(units AS BIGINT) AS units,
       CAST(revenue_cents AS BIGINT) AS revenue_cents
FROM (SELECT *, row_number() OVER (PARTITION BY top ORDER BY units DESC, revenue_cents DESC,
                                   product_id) AS rank FROM per)
WHERE rank <= 10
"""


def merchant_revenue_rank(purchases: DataFrame, products: DataFrame,
                          merchants: DataFrame) -> DataFrame:
    lines = _kept_lines_with_products(purchases, products)
    rev = lines.groupBy("merchant_id").agg(F.sum("amount_cents").alias("revenue_cents")) \
               .filter(F.col("revenue_cents") > 0)
    rev = rev.join(merchants.select("merchant_id", "market_id"), "merchant_id", "left")
    by_market = Window.partitionBy("market_id")
    ranked = Window.partitionBy("market_id").orderBy(F.desc("revenue_cents"))
    out = (rev.withColumn("dense_rank", F.dense_rank().over(ranked))
              .withColumn("share", F.col("revenue_cents") / F.sum("revenue_cents").over(by_market))
              .withColumn("cume_share", F.sum("share").over(
                  ranked.rangeBetween(Window.unboundedPreceding, Window.currentRow))))
    return conform(out, "market_id int, merchant_id bigint, revenue_cents bigint, dense_rank int, "
                        "share double, cume_share double")


def merchant_revenue_rank_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return merchant_revenue_rank(t.purchases, t.products, t.merchants)


MERCHANT_REVENUE_RANK_SQL = f"""
WITH {KEPT_LINES},
rev AS (SELECT p.merchant_id, sum(kl.amount_cents) AS revenue_cents
        FROM klines kl JOIN products p USING (product_id) GROUP BY 1 HAVING sum(kl.amount_cents) > 0),
r AS (SELECT m.market_id, rev.merchant_id, rev.revenue_cents,
             dense_rank() OVER (PARTITION BY m.market_id ORDER BY rev.revenue_cents DESC) AS dr,
             rev.revenue_cents / sum(rev.revenue_cents) OVER (PARTITION BY m.market_id) AS share
      FROM rev LEFT JOIN merchants m USING (merchant_id))
SELECT market_id, merchant_id, CAST(revenue_cents AS BIGINT) AS revenue_cents,
       CAST(dr AS INTEGER) AS dense_rank, share,
       sum(share) OVER (PARTITION BY market_id ORDER BY revenue_cents DESC
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cume_share
FROM r
"""


CHANNELS = ("web", "ios", "android")


def revenue_pivot_by_channel(purchases: DataFrame) -> DataFrame:
    kept = revenue_purchases(purchases)
    kept = kept.withColumn("week_start", week_start(utc_date("placed_at"))) \
               .withColumn("ch", F.coalesce("channel", F.lit("unknown")))
    out = (kept.groupBy("market_id", "week_start")
               .pivot("ch", list(CHANNELS) + ["unknown"]).agg(F.sum("goods_cents"))
               .fillna(0, subset=list(CHANNELS) + ["unknown"]))
    out = out.withColumn("total", sum(F.col(c) for c in list(CHANNELS) + ["unknown"]))
    return conform(out, "market_id int, week_start date, web bigint, ios bigint, android bigint, "
                        "unknown bigint, total bigint")


def revenue_pivot_by_channel_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_pivot_by_channel(_tables(spark, root).purchases)


REVENUE_PIVOT_BY_CHANNEL_SQL = f"""
WITH {KEPT}
SELECT market_id, {utc_week('placed_at')} AS week_start,
       CAST(coalesce(sum(goods_cents) FILTER (WHERE channel = 'web'), 0) AS BIGINT) AS web,
       CAST(coalesce(sum(goods_cents) FILTER (WHERE channel = 'ios'), 0) AS BIGINT) AS ios,
       CAST(coalesce(sum(goods_cents) FILTER (WHERE channel = 'android'), 0) AS BIGINT) AS android,
       CAST(coalesce(sum(goods_cents) FILTER (WHERE channel IS NULL), 0) AS BIGINT) AS unknown,
       CAST(coalesce(sum(goods_cents) FILTER (WHERE channel IN ('web', 'ios', 'android') OR channel IS NULL), 0) AS BIGINT) AS total
FROM kept GROUP BY 1, 2
"""


def coupon_usage(purchases: DataFrame) -> DataFrame:
    kept = revenue_purchases(purchases).withColumn("coupon", F.upper(F.trim("coupon_code"))) \
                                       .filter(F.col("coupon").isNotNull())
    out = kept.groupBy("coupon").agg(
        F.count("*").alias("n_purchases"), F.countDistinct("shopper_id").alias("n_shoppers"),
        F.avg("goods_cents").alias("avg_goods_cents"), F.min("placed_at").alias("first_used"))
    return conform(out, "coupon string, n_purchases bigint, n_shoppers bigint, "
                        "avg_goods_cents double, first_used timestamp")


def coupon_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return coupon_usage(_tables(spark, root).purchases)


COUPON_USAGE_SQL = f"""
WITH {KEPT}
SELECT upper(trim(coupon_code)) AS coupon, count(*) AS n_purchases,
       count(DISTINCT shopper_id) AS n_shoppers, avg(goods_cents) AS avg_goods_cents,
       min(placed_at) AS first_used
FROM kept WHERE coupon_code IS NOT NULL GROUP BY 1
"""


def basket_size_histogram(purchases: DataFrame) -> DataFrame:
    cur = current_purchases(purchases).filter(F.col("status") != "cancelled") \
                                      .withColumn("units", valid_units("lines"))
    counts = cur.groupBy("channel", "units").agg(F.count("*").alias("n_purchases"))
    w = Window.partitionBy("channel")
    out = counts.withColumn("share", F.col("n_purchases") / F.sum("n_purchases").over(w))
    return conform(out, "channel string, units bigint, n_purchases bigint, share double")


def basket_size_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_size_histogram(_tables(spark, root).purchases)


BASKET_SIZE_HISTOGRAM_SQL = f"""
WITH {CURRENT},
u AS (SELECT channel, coalesce(list_sum(list_transform(list_filter(lines, lambda l: l.quantity > 0
          AND l.unit_price_cents IS NOT NULL), lambda l: l.quantity::BIGINT)), 0) AS units
      FROM cur WHERE status <> 'cancelled'),
c AS (SELECT channel, units, count(*) AS n FROM u GROUP BY 1, 2)
SELECT channel, CAST(units AS BIGINT) AS units, n AS n_purchases,
       n / sum(n) OVER (PARTITION BY channel) AS share
FROM c
"""


def order_value_percentiles(purchases: DataFrame) -> DataFrame:
    kept = revenue_purchases(purchases)
    pct = exact_percentiles(kept, ["market_id"], "goods_cents", [50, 90, 99, 100])
    out = pct.withColumnRenamed("p100", "max")
    return conform(out, "market_id int, n bigint, p50 bigint, p90 bigint, p99 bigint, max bigint")


def order_value_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return order_value_percentiles(_tables(spark, root).purchases)


def _nearest_rank_sql(col: str, q: int) -> str:
    return (f"CAST(list_sort(list({col}))[CAST(ceil({q} * count(*) / 100.0) AS INTEGER)] AS BIGINT)")


ORDER_VALUE_PERCENTILES_SQL = f"""
WITH {KEPT}
SELECT market_id, count(*) AS n,
       {_nearest_rank_sql('goods_cents', 50)} AS p50,
       {_nearest_rank_sql('goods_cents', 90)} AS p90,
       {_nearest_rank_sql('goods_cents', 99)} AS p99,
       CAST(max(goods_cents) AS BIGINT) AS max
FROM kept GROUP BY 1
"""


def approx_order_value_quantiles(purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 99th percentile per market and week from a mergeable sketch."""
    kept = revenue_purchases(purchases).withColumn("week_start", week_start(utc_date("placed_at")))
    out = kept.groupBy("market_id", "week_start").agg(
        F.count("*").alias("n"),
        F.percentile_approx("goods_cents", [0.25, 0.5, 0.75, 0.99], accuracy).alias("q"))
    out = out.select("market_id", "week_start", "n",
                     *[F.col("q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])])
    return conform(out, "market_id int, week_start date, n bigint, q25 bigint, q50 bigint, "
                        "q75 bigint, q99 bigint")


def approx_order_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_order_value_quantiles(_tables(spark, root).purchases)


def refund_rate_by_merchant(purchases: DataFrame, products: DataFrame) -> DataFrame:
    cur = current_purchases(purchases).filter(F.col("status").isin("paid", "shipped", "refunded"))
    lines = purchase_lines(cur).join(products.select("product_id", "merchant_id"), "product_id")
    out = (lines.groupBy("merchant_id")
                .agg(F.count("*").alias("sold_lines"),
                     F.count(F.when(F.col("status") == "refunded", 1)).alias("refunded_lines"))
                .withColumn("refund_rate", F.col("refunded_lines") / F.col("sold_lines")))
    return conform(out, "merchant_id bigint, sold_lines bigint, refunded_lines bigint, "
                        "refund_rate double")


def refund_rate_by_merchant_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return refund_rate_by_merchant(t.purchases, t.products)


REFUND_RATE_BY_MERCHANT_SQL = f"""
WITH {CURRENT},
lines AS (SELECT status, l.product_id AS product_id FROM (SELECT status, unnest(lines) AS l FROM cur
          WHERE status IN ('paid', 'shipped', 'refunded'))
          WHERE l.quantity > 0 AND l.unit_price_cents IS NOT NULL)
SELECT p.merchant_id, count(*) AS sold_lines,
       count(*) FILTER (WHERE status = 'refunded') AS refunded_lines,
       count(*) FILTER (WHERE status = 'refunded') / count(*) AS refund_rate
FROM lines JOIN products p USING (product_id) GROUP BY 1
"""


def merchant_payouts(purchases: DataFrame, products: DataFrame, merchants: DataFrame,
                     default_bps: int = 1000) -> DataFrame:
    cur = current_purchases(purchases).filter(F.col("status").isin("shipped", "refunded"))
    lines = (purchase_lines(cur).join(products.select("product_id", "merchant_id"), "product_id")
                                .withColumn("week_start", week_start(utc_date("placed_at"))))
    agg = lines.groupBy("merchant_id", "week_start").agg(
        F.sum(F.when(F.col("status") == "shipped", F.col("amount_cents")).otherwise(0))
         .alias("gross_cents"),
        F.sum(F.when(F.col("status") == "refunded", F.col("amount_cents")).otherwise(0))
         .alias("refunded_cents"))
    agg = agg.filter((F.col("gross_cents") != 0) | (F.col("refunded_cents") != 0))
    agg = agg.join(merchants.select("merchant_id", "commission_bps"), "merchant_id", "left")
    # Integer floor division: gross is never negative, so div is floor.
    commission = F.expr(f"(gross_cents * CAST(coalesce(commission_bps, {int(default_bps)}) AS BIGINT))"
                        " div 10000")
    out = (agg.withColumn("commission_cents", commission)
              .withColumn("payout_cents", F.col("gross_cents") - F.col("commission_cents")
                          - F.col("refunded_cents")))
    return conform(out, "merchant_id bigint, week_start date, gross_cents bigint, "
                        "refunded_cents bigint, commission_cents bigint, payout_cents bigint")


def merchant_payouts_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return merchant_payouts(t.purchases, t.products, t.merchants)


MERCHANT_PAYOUTS_SQL = f"""
WITH {CURRENT},
lines AS (SELECT status, {utc_week('placed_at')} AS week_start, l.product_id AS product_id,
                 l.quantity::BIGINT * l.unit_price_cents AS amount
          FROM (SELECT status, placed_at, unnest(lines) AS l FROM cur WHERE status IN ('shipped', 'refunded'))
          WHERE l.quantity > 0 AND l.unit_price_cents IS NOT NULL),
agg AS (SELECT p.merchant_id, week_start,
               coalesce(sum(amount) FILTER (WHERE status = 'shipped'), 0) AS gross,
               coalesce(sum(amount) FILTER (WHERE status = 'refunded'), 0) AS refunded
        FROM lines JOIN products p USING (product_id) GROUP BY 1, 2)
SELECT a.merchant_id, week_start, CAST(gross AS BIGINT) AS gross_cents,
       CAST(refunded AS BIGINT) AS refunded_cents,
       CAST(floor(gross * coalesce(m.commission_bps, 1000) / 10000) AS BIGINT) AS commission_cents,
       CAST(gross - floor(gross * coalesce(m.commission_bps, 1000) / 10000) - refunded AS BIGINT) AS payout_cents
FROM agg a LEFT JOIN merchants m USING (merchant_id)
WHERE gross <> 0 OR refunded <> 0
"""


def daily_market_report(site_events: DataFrame, purchases: DataFrame, fx_rates: DataFrame,
                        markets: DataFrame, start: dt.date = PERIOD_START,
                        end: dt.date = PERIOD_END) -> DataFrame:
    from souk.plans.base import clean_events
    ev = clean_events(site_events).withColumn("day", utc_date("event_time"))
    devices = ev.groupBy("market_id", "day").agg(F.countDistinct("device_id").alias("devices"))
    kept = revenue_purchases(purchases).withColumn("day", utc_date("placed_at"))
    sales = kept.groupBy("market_id", "day").agg(F.count("*").alias("purchases"),
                                                 F.sum("goods_cents").alias("revenue_local_cents"))
    grid = day_grid(markets.select("market_id", "currency"), start, end)
    rep = (grid.join(devices, ["market_id", "day"], "left")
               .join(sales, ["market_id", "day"], "left")
               .fillna(0, subset=["devices", "purchases", "revenue_local_cents"]))
    rep = with_usd_rate(rep, fx_rates, "currency", "day", "rate")
    rep = (rep.withColumn("revenue_usd", F.col("revenue_local_cents") / 100.0 * F.col("rate"))
              .withColumn("conversion", F.when(F.col("devices") > 0,
                                               F.col("purchases") / F.col("devices"))))
    return conform(rep, DAILY_MARKET_REPORT_COLUMNS)


DAILY_MARKET_REPORT_COLUMNS = (
    "market_id int, day date, devices bigint, purchases bigint, revenue_local_cents bigint, "
    "revenue_usd double, conversion double")


def daily_market_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return daily_market_report(t.site_events, t.purchases, t.fx_rates, t.markets)


def category_path_rollup(products: DataFrame, purchases: DataFrame) -> DataFrame:
    lines = purchase_lines(revenue_purchases(purchases))
    rev = lines.groupBy("product_id").agg(F.sum("amount_cents").alias("rev"))
    prods = products.select("product_id", "active", category_parts("category_path").alias("parts"))
    prods = prods.join(rev, "product_id", "left")
    nodes = prods.select("*", F.explode(F.sequence(F.lit(1), F.size("parts"))).alias("level")) \
                 .withColumn("node", F.array_join(F.slice("parts", 1, F.col("level")), " > "))
    out = nodes.groupBy("node").agg(
        F.first("level").alias("level"), F.count("*").alias("n_products"),
        F.count(F.when(F.col("active"), 1)).alias("n_active"),
        F.coalesce(F.sum("rev"), F.lit(0)).alias("revenue_cents"))
    return conform(out, "node string, level int, n_products bigint, n_active bigint, "
                        "revenue_cents bigint")


def category_path_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return category_path_rollup(t.products, t.purchases)


def daily_category_series_filled(purchases: DataFrame, products: DataFrame,
                                 start: dt.date = PERIOD_START,
                                 end: dt.date = PERIOD_END) -> DataFrame:
    lines = _kept_lines_with_products(purchases, products).withColumn("day", utc_date("placed_at"))
    units = lines.groupBy("top", "day").agg(F.sum("quantity").alias("units"))
    tops = products.select(top_category("category_path").alias("top")).distinct()
    grid = day_grid(tops, start, end)
    out = (grid.join(units, ["top", "day"], "left").fillna(0, subset=["units"])
               .withColumn("filled", F.col("units") == 0))
    return conform(out, "top string, day date, units bigint, filled boolean")


def daily_category_series_filled_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return daily_category_series_filled(t.purchases, t.products)


DAILY_CATEGORY_SERIES_FILLED_SQL = f"""
WITH {KEPT_LINES},
tops AS (SELECT DISTINCT {top_of('category_path')} AS top FROM products),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
u AS (SELECT {top_of('p.category_path')} AS top, {utc_day('kl.placed_at')} AS day, sum(kl.quantity) AS units
      FROM klines kl JOIN products p USING (product_id) GROUP BY 1, 2)
SELECT t.top, d.day, CAST(coalesce(u.units, 0) AS BIGINT) AS units, coalesce(u.units, 0) = 0 AS filled
FROM tops t CROSS JOIN days d LEFT JOIN u ON u.top = t.top AND u.day = d.day
"""


def _daily_market_revenue(purchases: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue per market and day of the period, 0 on days without purchases."""
    kept = revenue_purchases(purchases).withColumn("day", utc_date("placed_at"))
    rev = kept.groupBy("market_id", "day").agg(F.sum("goods_cents").alias("revenue_cents"))
    grid = day_grid(kept.select("market_id").distinct(), start, end)
    return grid.join(rev, ["market_id", "day"], "left").fillna(0, subset=["revenue_cents"])


def revenue_moving_average_7d(purchases: DataFrame, start: dt.date = PERIOD_START,
                              end: dt.date = PERIOD_END) -> DataFrame:
    daily = _daily_market_revenue(purchases, start, end)
    w = Window.partitionBy("market_id").orderBy("day").rowsBetween(-6, 0)
    out = daily.withColumn("ma7", F.avg("revenue_cents").over(w))
    return conform(out, "market_id int, day date, revenue_cents bigint, ma7 double")


def revenue_moving_average_7d_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_moving_average_7d(_tables(spark, root).purchases)


_DAILY_REVENUE_SQL = f"""
WITH {KEPT},
mk AS (SELECT DISTINCT market_id FROM kept),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
rev AS (SELECT market_id, {utc_day('placed_at')} AS day, sum(goods_cents) AS r FROM kept GROUP BY 1, 2),
daily AS (SELECT mk.market_id, days.day, CAST(coalesce(rev.r, 0) AS BIGINT) AS revenue_cents
          FROM mk CROSS JOIN days LEFT JOIN rev ON rev.market_id = mk.market_id AND rev.day = days.day)"""

REVENUE_MOVING_AVERAGE_7D_SQL = _DAILY_REVENUE_SQL + """
SELECT market_id, day, revenue_cents,
       avg(revenue_cents) OVER (PARTITION BY market_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7
FROM daily
"""


def week_over_week_growth(purchases: DataFrame, first_week: dt.date = dt.date(2025, 12, 29),
                          last_week: dt.date = dt.date(2026, 3, 30)) -> DataFrame:
    kept = revenue_purchases(purchases).withColumn("week_start", week_start(utc_date("placed_at")))
    rev = kept.groupBy("market_id", "week_start").agg(F.sum("goods_cents").alias("revenue_cents"))
    weeks = kept.select("market_id").distinct().withColumn(
        "week_start", F.explode(F.sequence(F.lit(first_week), F.lit(last_week),
                                           F.expr("INTERVAL 7 DAYS"))))
    w = Window.partitionBy("market_id").orderBy("week_start")
    out = (weeks.join(rev, ["market_id", "week_start"], "left").fillna(0, subset=["revenue_cents"])
                .withColumn("prev_cents", F.lag("revenue_cents").over(w))
                .withColumn("growth", F.when(F.col("prev_cents") != 0,
                                             (F.col("revenue_cents") - F.col("prev_cents"))
                                             / F.col("prev_cents"))))
    return conform(out, "market_id int, week_start date, revenue_cents bigint, prev_cents bigint, "
                        "growth double")


def week_over_week_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return week_over_week_growth(_tables(spark, root).purchases)


WEEK_OVER_WEEK_GROWTH_SQL = f"""
WITH {KEPT},
mk AS (SELECT DISTINCT market_id FROM kept),
weeks AS (SELECT CAST(unnest(generate_series(DATE '2025-12-29', DATE '2026-03-30', INTERVAL 7 DAY)) AS DATE) AS week_start),
rev AS (SELECT market_id, {utc_week('placed_at')} AS week_start, sum(goods_cents) AS r FROM kept GROUP BY 1, 2),
g AS (SELECT mk.market_id, weeks.week_start, CAST(coalesce(rev.r, 0) AS BIGINT) AS revenue_cents
      FROM mk CROSS JOIN weeks LEFT JOIN rev ON rev.market_id = mk.market_id AND rev.week_start = weeks.week_start)
SELECT market_id, week_start, revenue_cents,
       lag(revenue_cents) OVER (PARTITION BY market_id ORDER BY week_start) AS prev_cents,
       CASE WHEN lag(revenue_cents) OVER (PARTITION BY market_id ORDER BY week_start) <> 0
            THEN (revenue_cents - lag(revenue_cents) OVER (PARTITION BY market_id ORDER BY week_start))
                 / lag(revenue_cents) OVER (PARTITION BY market_id ORDER BY week_start) END AS growth
FROM g
"""


def revenue_anomalies(purchases: DataFrame, start: dt.date = PERIOD_START,
                      end: dt.date = PERIOD_END, window_days: int = 28, min_history: int = 14,
                      z_limit: float = 3.0) -> DataFrame:
    daily = _daily_market_revenue(purchases, start, end)
    w = Window.partitionBy("market_id").orderBy("day")
    trailing = w.rowsBetween(-window_days, -1)
    out = (daily.withColumn("__i", F.row_number().over(w) - 1)
                .withColumn("mean", F.avg("revenue_cents").over(trailing))
                .withColumn("std", F.stddev_pop("revenue_cents").over(trailing))
                .filter(F.col("__i") >= min_history)
                .withColumn("z", F.when(F.col("std") != 0,
                                        (F.col("revenue_cents") - F.col("mean")) / F.col("std")))
                .filter(F.abs("z") > z_limit))
    return conform(out, "market_id int, day date, revenue_cents bigint, mean double, std double, "
                        "z double")


def revenue_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_anomalies(_tables(spark, root).purchases)


REVENUE_ANOMALIES_SQL = _DAILY_REVENUE_SQL + """,
s AS (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY day) - 1 AS i,
             avg(revenue_cents) OVER (PARTITION BY market_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean,
             stddev_pop(revenue_cents) OVER (PARTITION BY market_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS std
      FROM daily)
SELECT market_id, day, revenue_cents, mean, std, (revenue_cents - mean) / std AS z
FROM s WHERE i >= 14 AND std <> 0 AND abs((revenue_cents - mean) / std) > 3
"""
