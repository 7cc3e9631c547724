"""How many sessions are open at once, for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.columns import MICROS_PER_DAY, conform, utc_date
from souk.plans.events import _SESSIONS_SQL, sessionized_events
from souk.session import shared_dir, use_utc
from souk.sources.tables import read_table

BUCKET_MICROS = 600_000_000


def open_sessions(sessions: DataFrame) -> DataFrame:
    """(at, open): how many of ``sessions`` (first and last, in microseconds) are open at each instant that counts.

    Those are the instants at which a session starts, and each midnight that one runs
    through. Changes are first added up by instant. A task then counts inside a ten-minute
    bucket; what is open before it comes from one row for each bucket.
    """
    first_night = F.floor(F.col("first") / MICROS_PER_DAY) + 1
    nights = F.when(F.col("last") >= first_night * MICROS_PER_DAY,
                    F.sequence(first_night, F.floor(F.col("last") / MICROS_PER_DAY)))
    night = F.transform(nights, lambda day: F.struct((day * MICROS_PER_DAY).alias("at"), F.lit(0).alias("change"), F.lit(True).alias("counts")))
    ends = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("change"), F.lit(True).alias("counts")),
                   F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("counts")))
    changes = sessions.select(F.inline(F.concat(ends, F.coalesce(night, F.array()))))
    changes = changes.groupBy("at").agg(F.sum("change").alias("change"), F.max("counts").alias("counts")).withColumn(
        "bucket", F.floor(F.col("at") / BUCKET_MICROS))
    shared_dir(sessions.sparkSession)
    changes = changes.checkpoint()
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # a row for each ten minutes
    carried = changes.groupBy("bucket").agg(F.sum("change").alias("change")).select(
        "bucket", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    inside = Window.partitionBy("bucket").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.withColumn("so_far", F.sum("change").over(inside)).join(carried, "bucket").filter("counts").select(
        "at", (F.col("so_far") + F.col("carried")).alias("open"))


def peak_concurrent_sessions(site_events: DataFrame) -> DataFrame:
    """Per UTC day the most sessions open at one instant, and the first such instant."""
    micros = F.unix_micros("event_time")
    sessions = sessionized_events(site_events).groupBy("device_id", "session_start").agg(
        F.min(micros).alias("first"), F.max(micros).alias("last"))
    at = F.timestamp_micros("at")
    best = open_sessions(sessions).groupBy(utc_date(at).alias("day")).agg(F.max(F.struct("open", -F.col("at"))).alias("best"))
    return conform(best.select("day", F.col("best.open").alias("peak_sessions"), F.timestamp_micros(-F.col("best.col2")).alias("peak_at")),
                   "day date, peak_sessions bigint, peak_at timestamp")


def peak_concurrent_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return peak_concurrent_sessions(read_table(spark, root, "site_events"))


PEAK_CONCURRENT_SESSIONS_SQL = _SESSIONS_SQL + """,
s2 AS (SELECT device_id, session_start AS a, max(event_time) AS b FROM se GROUP BY 1, 2),
instants AS (SELECT a AS t FROM s2 UNION
             SELECT unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b, INTERVAL 1 DAY)) FROM s2),
starts AS (SELECT a AS t, count(*) AS n FROM s2 GROUP BY 1), ends AS (SELECT b AS t, count(*) AS n FROM s2 GROUP BY 1),
upto AS (SELECT t, sum(n) OVER (ORDER BY t) AS n FROM starts), gone AS (SELECT t, sum(n) OVER (ORDER BY t) AS n FROM ends),
o AS (SELECT i.t, upto.n - coalesce((SELECT max(gone.n) FROM gone WHERE gone.t < i.t), 0) AS n FROM instants i ASOF JOIN upto ON i.t >= upto.t)
SELECT CAST(timezone('UTC', t) AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak_sessions, arg_max(t, (n, -epoch_us(t))) AS peak_at
FROM o GROUP BY 1
"""
