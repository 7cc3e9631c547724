"""How long new buyers take to buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.columns import conform, utc_date
from souk.operators.dedup import top_n_per_key
from souk.plans.base import revenue_purchases
from souk.plans.sql_common import KEPT, utc_day
from souk.session import use_utc
from souk.sources.tables import read_table

SURVIVAL_COLUMNS = "market_id int, days int, at_risk bigint, bought_again bigint, not_yet double"


def second_purchase_survival(purchases: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per market, of the share of buyers without a second purchase after some days.

    Buyers with one purchase count as observed until the last day of the data, and then
    leave the estimate without lowering it.
    """
    bought = revenue_purchases(purchases, with_shopper=True).select("shopper_id", "purchase_id", "market_id", "placed_at")
    last_day = bought.agg(F.max(utc_date("placed_at"))).first()[0]
    firsts = top_n_per_key(bought, ["shopper_id"], [F.col("placed_at"), F.col("purchase_id")], 2)
    nth = lambda n, c: F.max(F.when(F.col("rank") == n, c))
    shoppers = firsts.groupBy("shopper_id").agg(nth(1, F.col("market_id")).alias("market_id"), nth(1, utc_date("placed_at")).alias("first"),
                                                nth(2, utc_date("placed_at")).alias("second"))
    days = F.datediff(F.coalesce("second", F.lit(last_day)), "first")
    by_day = shoppers.groupBy("market_id", days.alias("days")).agg(F.count("*").alias("n"), F.count("second").alias("bought_again"))
    # From here on there is one row for each market and number of days.
    later = Window.partitionBy("market_id").orderBy(F.desc("days"))
    events = by_day.withColumn("at_risk", F.sum("n").over(later)).filter("bought_again > 0")
    so_far = Window.partitionBy("market_id").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stayed = F.collect_list(1 - F.col("bought_again") / F.col("at_risk")).over(so_far)
    return conform(events.withColumn("not_yet", F.aggregate(stayed, F.lit(1.0), lambda a, b: a * b)), SURVIVAL_COLUMNS)


def second_purchase_survival_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return second_purchase_survival(read_table(spark, root, "purchases"))


SECOND_PURCHASE_SURVIVAL_SQL = f"""
WITH {KEPT},
p AS (SELECT *, {utc_day('placed_at')} AS d, row_number() OVER (PARTITION BY shopper_id ORDER BY placed_at, purchase_id) AS n,
             max({utc_day('placed_at')}) OVER () AS last_d FROM kept WHERE shopper_id IS NOT NULL),
s AS (SELECT a.market_id, coalesce(b.d, a.last_d) - a.d AS days, b.d IS NOT NULL AS again
      FROM p a LEFT JOIN p b ON a.shopper_id = b.shopper_id AND b.n = 2 WHERE a.n = 1),
r AS (SELECT e.market_id, e.days, count(*) AS at_risk, count(*) FILTER (WHERE s.days = e.days AND s.again) AS bought_again
      FROM (SELECT DISTINCT market_id, days FROM s WHERE again) e JOIN s ON s.market_id = e.market_id AND s.days >= e.days GROUP BY 1, 2)
SELECT market_id, CAST(days AS INT) AS days, at_risk, bought_again,
       product(1 - bought_again / at_risk) OVER (PARTITION BY market_id ORDER BY days) AS not_yet FROM r
"""
