"""How purchases move through their statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.columns import conform, seconds_between
from souk.operators.percentiles import exact_percentiles
from souk.session import use_utc
from souk.sources.tables import Tables

STILL_OPEN = "(open)"


def order_status_flow(purchases: DataFrame) -> DataFrame:
    """How long purchases stay in a status before the next one, and how many are still in it, per market.

    A stay covers consecutive versions of one status; median and 90th percentile are nearest-rank.
    """
    versions = purchases.select("purchase_id", "updated_at", "market_id", "status") \
                        .dropDuplicates(["purchase_id", "updated_at"])
    in_order = Window.partitionBy("purchase_id").orderBy("updated_at")
    latest = F.last("market_id").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    stays = (versions.withColumn("market_id", latest).withColumn("before", F.lag("status").over(in_order))
                     .filter(F.col("before").isNull() | (F.col("before") != F.col("status")))
                     .withColumn("next_status", F.coalesce(F.lead("status").over(in_order), F.lit(STILL_OPEN)))
                     .withColumn("hours", seconds_between(F.lead("updated_at").over(in_order), "updated_at") / 3600))
    flow = ["market_id", "status", "next_status"]
    counts = stays.groupBy(*flow).agg(F.count("*").alias("stays"))
    lengths = exact_percentiles(stays, flow, "hours", [50, 90]).drop("n")
    out = counts.join(lengths, flow, "left").withColumnsRenamed({"p50": "median_hours", "p90": "p90_hours"})
    return conform(out, "market_id int, status string, next_status string, stays bigint, "
                        "median_hours double, p90_hours double")


def order_status_flow_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return order_status_flow(Tables(spark, root).purchases)


ORDER_STATUS_FLOW_SQL = """
WITH v AS (SELECT DISTINCT purchase_id, updated_at, market_id, status FROM purchases),
b AS (SELECT *, lag(status) OVER w AS before, arg_max(market_id, updated_at) OVER (PARTITION BY purchase_id) AS market
      FROM v WINDOW w AS (PARTITION BY purchase_id ORDER BY updated_at)),
s AS (SELECT market, status, coalesce(lead(status) OVER w, '(open)') AS next_status,
             (epoch_us(lead(updated_at) OVER w) - epoch_us(updated_at)) / 3.6e9 AS hours
      FROM b WHERE before IS DISTINCT FROM status WINDOW w AS (PARTITION BY purchase_id ORDER BY updated_at))
SELECT market AS market_id, status, next_status, count(*) AS stays,
       quantile_disc(hours, 0.5) AS median_hours, quantile_disc(hours, 0.9) AS p90_hours
FROM s GROUP BY 1, 2, 3
"""
