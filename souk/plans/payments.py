"""Payment attempts reconciled against current purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.columns import MICROS_PER_DAY, conform, goods_cents, seconds_between
from souk.operators.dedup import first_per_key
from souk.plans.base import current_purchases
from souk.plans.sql_common import CURRENT, GOODS
from souk.session import use_utc
from souk.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per purchase_id: attempts, approved/refund flags and the settled amount."""
    o = F.col("outcome")
    return payments.groupBy("purchase_id").agg(
        F.count("*").alias("n_attempts"),
        F.coalesce(F.sum(F.when(o.isin("approved", "refund"), F.col("amount_cents"))), F.lit(0))
         .alias("paid_cents"),
        F.max(o == "approved").alias("any_approved"),
        F.max(o == "refund").alias("any_refund"))


def payments_reconcile(payments: DataFrame, purchases: DataFrame) -> DataFrame:
    cur = current_purchases(purchases).select(
        "purchase_id", "status", (goods_cents("lines") + F.col("shipping_cents")).alias("due_cents"),
        F.lit(True).alias("__has_purchase"))
    out = cur.join(payment_totals(payments), "purchase_id", "full_outer")
    state = (F.when(F.col("__has_purchase").isNull(), "orphan_payment")
              .when(~F.coalesce("any_approved", F.lit(False)), "unpaid")
              .when(F.coalesce("any_refund", F.lit(False)), "refunded")
              .when(F.coalesce("paid_cents", F.lit(0)) != F.col("due_cents"), "mismatch")
              .otherwise("ok"))
    out = (out.withColumn("state", state)
              .fillna(0, subset=["paid_cents", "n_attempts"]))
    return conform(out, "purchase_id bigint, status string, due_cents bigint, paid_cents bigint, "
                        "n_attempts int, state string")


def payments_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return payments_reconcile(t.payments, t.purchases)


PAYMENTS_RECONCILE_SQL = f"""
WITH {CURRENT},
c AS (SELECT purchase_id, status, {GOODS} + shipping_cents AS due_cents FROM cur),
p AS (SELECT purchase_id, count(*) AS n_attempts,
             coalesce(sum(amount_cents) FILTER (WHERE outcome IN ('approved', 'refund')), 0) AS paid_cents,
             bool_or(outcome = 'approved') AS any_approved, bool_or(outcome = 'refund') AS any_refund
      FROM payments GROUP BY 1)
SELECT coalesce(c.purchase_id, p.purchase_id) AS purchase_id, c.status, CAST(c.due_cents AS BIGINT) AS due_cents,
       CAST(coalesce(p.paid_cents, 0) AS BIGINT) AS paid_cents, CAST(coalesce(p.n_attempts, 0) AS INTEGER) AS n_attempts,
       CASE WHEN c.purchase_id IS NULL THEN 'orphan_payment'
            WHEN NOT coalesce(p.any_approved, false) THEN 'unpaid'
            WHEN coalesce(p.any_refund, false) THEN 'refunded'
            WHEN coalesce(p.paid_cents, 0) <> c.due_cents THEN 'mismatch'
            ELSE 'ok' END AS state
FROM c FULL OUTER JOIN p ON c.purchase_id = p.purchase_id
"""


def purchases_without_approved_payment(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    cur = current_purchases(purchases).filter(F.col("status").isin("paid", "shipped"))
    approved = payments.filter(F.col("outcome") == "approved").select("purchase_id")
    attempts = payments.groupBy("purchase_id").agg(F.count("*").alias("n_attempts"))
    out = (cur.join(approved, "purchase_id", "left_anti")
              .join(attempts, "purchase_id", "left").fillna(0, subset=["n_attempts"]))
    return conform(out, "purchase_id bigint, status string, placed_at timestamp, n_attempts bigint")


def purchases_without_approved_payment_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return purchases_without_approved_payment(t.purchases, t.payments)


PURCHASES_WITHOUT_APPROVED_PAYMENT_SQL = f"""
WITH {CURRENT}
SELECT c.purchase_id, c.status, c.placed_at,
       (SELECT count(*) FROM payments p WHERE p.purchase_id = c.purchase_id) AS n_attempts
FROM cur c
WHERE c.status IN ('paid', 'shipped')
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.purchase_id = c.purchase_id AND p.outcome = 'approved')
"""


def payment_retry_chains(payments: DataFrame) -> DataFrame:
    """Each purchase's attempts in order, with where and when the first approval came.

    The per-purchase attempt list is the output itself; attempts per purchase
    are few, so collecting them per group stays small.
    """
    att = payments.filter(F.col("outcome") != "refund")
    chains = att.groupBy("purchase_id").agg(
        F.count("*").alias("n_attempts"),
        F.array_sort(F.collect_list(F.struct("attempted_at", "payment_id", "outcome"))).alias("__a"),
        F.min("attempted_at").alias("__first"),
        F.min_by("attempted_at", F.when(F.col("outcome") == "approved",
                                        F.struct("attempted_at", "payment_id")))
         .alias("first_approved_at"))
    outcomes = F.transform("__a", lambda x: x["outcome"])
    pos = F.array_position(outcomes, "approved")
    out = (chains.withColumn("outcomes", outcomes)
                 .withColumn("attempts_to_approve", F.when(pos > 0, pos))
                 .withColumn("seconds_to_approve", seconds_between("first_approved_at", "__first")))
    return conform(out, "purchase_id bigint, n_attempts int, outcomes array<string>, "
                        "first_approved_at timestamp, attempts_to_approve int, "
                        "seconds_to_approve double")


def payment_retry_chains_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_retry_chains(_tables(spark, root).payments)


PAYMENT_RETRY_CHAINS_SQL = """
WITH a AS (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY attempted_at, payment_id) AS pos
           FROM payments WHERE outcome <> 'refund')
SELECT purchase_id, CAST(count(*) AS INTEGER) AS n_attempts,
       list(outcome ORDER BY attempted_at, payment_id) AS outcomes,
       min(attempted_at) FILTER (WHERE outcome = 'approved') AS first_approved_at,
       CAST(min(pos) FILTER (WHERE outcome = 'approved') AS INTEGER) AS attempts_to_approve,
       (epoch_us(min(attempted_at) FILTER (WHERE outcome = 'approved')) - epoch_us(min(attempted_at))) / 1e6 AS seconds_to_approve
FROM a GROUP BY 1
"""


def purchase_payment_latency(purchases: DataFrame, payments: DataFrame,
                             within_seconds: int = 3600) -> DataFrame:
    """Interval join: approved payments within an hour after the purchase was placed."""
    placed = purchases.groupBy("purchase_id").agg(F.min("placed_at").alias("placed_at"))
    appr = payments.filter(F.col("outcome") == "approved") \
                   .select("purchase_id", "payment_id", "attempted_at")
    cond = [placed.purchase_id == appr.purchase_id,
            appr.attempted_at >= placed.placed_at,
            appr.attempted_at <= placed.placed_at + F.expr(f"INTERVAL {int(within_seconds)} SECONDS")]
    out = placed.join(appr, cond).select(
        placed.purchase_id, appr.payment_id,
        seconds_between(appr.attempted_at, placed.placed_at).alias("delay_seconds"))
    return conform(out, "purchase_id bigint, payment_id bigint, delay_seconds double")


def purchase_payment_latency_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return purchase_payment_latency(t.purchases, t.payments)


PURCHASE_PAYMENT_LATENCY_SQL = """
WITH pl AS (SELECT purchase_id, min(placed_at) AS placed_at FROM purchases GROUP BY 1)
SELECT pl.purchase_id, p.payment_id, (epoch_us(p.attempted_at) - epoch_us(pl.placed_at)) / 1e6 AS delay_seconds
FROM pl JOIN payments p ON p.purchase_id = pl.purchase_id AND p.outcome = 'approved'
 AND p.attempted_at BETWEEN pl.placed_at AND pl.placed_at + INTERVAL 1 HOUR
"""


def payment_risk_features(payments: DataFrame, purchases: DataFrame, shopper_updates: DataFrame,
                          markets: DataFrame) -> DataFrame:
    """What was known about shopper, purchase and card when each payment was attempted.

    Purchases, disputed payments, profile changes and attempts of a shopper form one time line,
    and each attempt counts those in the days before it. Disputes count from 20 days after the
    payment, when they are known. Purchases without a known shopper have no such counts.
    """
    first = first_per_key(purchases, ["purchase_id"], [F.col("updated_at")]).select(
        "purchase_id", "shopper_id", "market_id", F.unix_micros("placed_at").alias("placed"))
    paid = payments.withColumn("t", F.unix_micros("attempted_at"))
    earlier = Window.partitionBy("purchase_id").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    codes = F.broadcast(markets.select("market_id", "code"))  # one row per country served
    attempts = (paid.withColumn("failed_before", F.count_if(F.col("outcome").isin("declined", "error")).over(earlier))
                    .join(first, "purchase_id", "left").join(codes, "market_id", "left")
                    .withColumn("foreign_card", F.col("card_country") != F.col("code")))
    out = ["payment_id", "shopper_id", "failed_before", "foreign_card"]
    asked = attempts.filter(F.col("outcome") != "refund").select(*out, "t", "placed", F.lit("attempt").alias("kind"))

    known = F.col("shopper_id").isNotNull()
    line = asked.filter(known)
    for kind, rows in {"purchase": first.withColumnRenamed("placed", "t"),
                       "chargeback": attempts.filter("chargeback"),
                       "change": shopper_updates.dropDuplicates(["change_id"])
                                                .withColumn("t", F.unix_micros("changed_at"))}.items():
        line = line.unionByName(rows.filter(known).select("shopper_id", "t", F.lit(kind).alias("kind")),
                                allowMissingColumns=True)
    time = Window.partitionBy("shopper_id").orderBy("t")

    def before(kind: str, start: int, end: int) -> F.Column:
        return F.count_if(F.col("kind") == kind).over(time.rangeBetween(start, end))

    month = 30 * MICROS_PER_DAY
    own = F.col("placed").between(F.col("t") - month, F.col("t") - 1).cast("int")
    counted = (line.withColumn("purchases_30d", before("purchase", -month, -1) - own)
                   .withColumn("chargebacks_known", before("chargeback", Window.unboundedPreceding, -20 * MICROS_PER_DAY))
                   .withColumn("profile_changes_7d", before("change", -7 * MICROS_PER_DAY, -1))
                   .filter(F.col("kind") == "attempt"))
    return conform(counted.unionByName(asked.filter(~known), allowMissingColumns=True),
                   "payment_id bigint, shopper_id bigint, failed_before bigint, purchases_30d bigint, "
                   "chargebacks_known bigint, profile_changes_7d bigint, foreign_card boolean")


PAYMENT_RISK_FEATURES_SQL = """
WITH f AS (SELECT purchase_id, arg_min(struct_pack(s := shopper_id, m := market_id, p := placed_at), updated_at) AS f
           FROM purchases GROUP BY 1),
a AS (SELECT y.*, f.s AS shopper_id, f.m AS market_id FROM payments y LEFT JOIN f USING (purchase_id)),
u AS (SELECT DISTINCT change_id, shopper_id, changed_at FROM shopper_updates),
p30 AS (SELECT a.payment_id, count(*) AS n FROM a JOIN f ON f.f.s = a.shopper_id AND f.purchase_id <> a.purchase_id
        AND f.f.p >= a.attempted_at - INTERVAL 720 HOUR AND f.f.p < a.attempted_at GROUP BY 1),
cb AS (SELECT a.payment_id, count(*) AS n FROM a JOIN a b ON b.shopper_id = a.shopper_id AND b.chargeback
       AND b.attempted_at <= a.attempted_at - INTERVAL 480 HOUR GROUP BY 1),
ch AS (SELECT a.payment_id, count(*) AS n FROM a JOIN u ON u.shopper_id = a.shopper_id
       AND u.changed_at >= a.attempted_at - INTERVAL 168 HOUR AND u.changed_at < a.attempted_at GROUP BY 1),
fb AS (SELECT a.payment_id, count(*) AS n FROM a JOIN payments b ON b.purchase_id = a.purchase_id
       AND b.outcome IN ('declined', 'error') AND b.attempted_at < a.attempted_at GROUP BY 1)
SELECT a.payment_id, a.shopper_id, coalesce(fb.n, 0) AS failed_before,
       CASE WHEN a.shopper_id IS NOT NULL THEN coalesce(p30.n, 0) END AS purchases_30d,
       CASE WHEN a.shopper_id IS NOT NULL THEN coalesce(cb.n, 0) END AS chargebacks_known,
       CASE WHEN a.shopper_id IS NOT NULL THEN coalesce(ch.n, 0) END AS profile_changes_7d,
       a.card_country <> m.code AS foreign_card
FROM a LEFT JOIN p30 USING (payment_id) LEFT JOIN cb USING (payment_id) LEFT JOIN ch USING (payment_id)
     LEFT JOIN fb USING (payment_id) LEFT JOIN markets m ON m.market_id = a.market_id
WHERE a.outcome <> 'refund'
"""
