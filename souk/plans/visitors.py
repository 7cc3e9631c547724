"""Distinct visitors over any range of days, counted from one small summary per market and day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.columns import KNOWN_EVENT_TYPES, conform, norm_event_type, utc_date
from souk.plans.loads import exists, replace_partitions
from souk.plans.sales import PERIOD_END, PERIOD_START
from souk.plans.sql_common import CLEAN_EVENTS, utc_day
from souk.session import output_dir, shared_dir, use_utc
from souk.sources.tables import Tables

SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8%, and 16 KB for a busy market's day
SUMMARIES = "market_id int, visitors binary, day date"


def visitor_summaries(site_events: DataFrame) -> DataFrame:
    """(market_id, visitors, day): a sketch of the devices with known-type events in each market and day.

    A sketch remembers a device once, so replays and repeats need not be removed first.
    """
    known = site_events.filter(norm_event_type("event_type").isin(*KNOWN_EVENT_TYPES))
    return known.groupBy("market_id", utc_date("event_time").alias("day")).agg(
        F.hll_sketch_agg("device_id", SKETCH_BITS).alias("visitors")).select("market_id", "visitors", "day")


def load_visitors(spark: SparkSession, site_events: DataFrame, table: str) -> DataFrame:
    """Add events to the summaries at ``table``, which is in folders by day.

    Late events are merged into their day's summary; other events of that day aren't read
    again. Loading the same events twice changes nothing.
    """
    shared_dir(spark)
    new = visitor_summaries(site_events).checkpoint()
    if exists(spark, table):
        stored = spark.read.schema(SUMMARIES).parquet(table).join(new.select("day").distinct(), "day", "left_semi")
        new = new.unionByName(stored).groupBy("market_id", "day").agg(
            F.hll_union_agg("visitors").alias("visitors")).select("market_id", "visitors", "day").checkpoint()
    replace_partitions(new, table, "day")
    return spark.read.schema(SUMMARIES).parquet(table)


def rolling_visitors(summaries: DataFrame, markets: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END,
                     spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Visitors per market in the last 1, 7 and 28 days up to each day, from the summaries alone.

    Each longer span has to be a multiple of the one before: it merges that one's results.
    """
    days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    out = markets.select("market_id", days)
    merged, step = summaries.select("market_id", "day", "visitors"), 1
    for span in spans:
        # Merging even a single sketch, with itself, makes the estimate depend on its registers only.
        merged = merged.select("market_id", "visitors", F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(span // step - 1)), lambda i: F.date_add("day", i * step))).alias("day"))
        merged = merged.groupBy("market_id", "day").agg(F.hll_union_agg("visitors").alias("visitors"))
        count = F.hll_sketch_estimate(F.hll_union("visitors", "visitors")).alias(f"visitors_{span}d")
        out = out.join(merged.select("market_id", "day", count), ["market_id", "day"], "left")
        step = span
    return out.na.fill(0)


def rolling_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, root)
    summaries = load_visitors(spark, t.site_events, output_dir(spark, root, "visitor_summaries"))
    return conform(rolling_visitors(summaries, t.markets),
                   "market_id int, day date, visitors_1d bigint, visitors_7d bigint, visitors_28d bigint")


# Exact counts, which the estimates are within a few percent of.
ROLLING_VISITORS_SQL = f"""
WITH {CLEAN_EVENTS},
seen AS (SELECT DISTINCT market_id, device_id, {utc_day('event_time')} AS day FROM clean),
grid AS (SELECT market_id, CAST(d AS DATE) AS day FROM markets, generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY) t(d))
SELECT g.market_id, g.day, count(DISTINCT device_id) FILTER (WHERE s.day = g.day) AS visitors_1d,
       count(DISTINCT device_id) FILTER (WHERE s.day > g.day - 7) AS visitors_7d, count(DISTINCT device_id) AS visitors_28d
FROM grid g LEFT JOIN seen s ON s.market_id = g.market_id AND s.day BETWEEN g.day - 27 AND g.day GROUP BY 1, 2
"""
