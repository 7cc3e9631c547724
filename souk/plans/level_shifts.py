"""Lasting shifts in the daily revenue of each market."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.columns import utc_date
from souk.plans.base import revenue_purchases
from souk.plans.sales import PERIOD_END, PERIOD_START
from souk.session import use_utc
from souk.sources.tables import read_table

LEAST_DAYS = 7
SHIFT_COLUMNS = "market_id int, period int, first_day date, last_day date, mean_cents double, change_cents double"


def periods(values: list[int], least: int = LEAST_DAYS) -> list[int]:
    """Where the periods of constant level start that fit ``values`` best.

    The cost to keep low is the squared differences from each period's mean, and for each
    period 2 ln(n) times the noise, taken from differences between successive days. For
    every number of periods the best cuts are found exactly; of equal ones, the earliest.
    """
    n = len(values)
    sums, squares = [0], [0]
    for v in values:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    spread = lambda a, b: squares[b] - squares[a] - Fraction((sums[b] - sums[a]) ** 2, b - a)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / max(1, n - 1) / 2
    best = {b: (spread(0, b), (0,)) for b in range(min(least, n), n + 1)}  # by end, with one period more each time
    found = [best[n]]
    while best := {b: min((best[a][0] + spread(a, b), (*best[a][1], a)) for a in best if a <= b - least)
                   for b in range(min(best) + least, n + 1)}:
        found.append(best[n])
    return list(min(found, key=lambda f: float(f[0]) + 2 * math.log(n) * noise * len(f[1]))[1])


def revenue_level_shifts(purchases: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Periods of steady daily revenue per market between ``start`` and ``end``, with the change from one to the next."""
    daily = revenue_purchases(purchases).groupBy("market_id", utc_date("placed_at").alias("day")).agg(
        F.sum("goods_cents").alias("cents")).filter(F.col("day").between(start, end))
    days = [start + dt.timedelta(i) for i in range((end - start).days + 1)]

    def shifts(market: pd.DataFrame) -> pd.DataFrame:
        """One market, with a row for each day at most."""
        cents = dict(zip(market["day"], market["cents"].tolist()))
        values = [cents.get(day, 0) for day in days]
        starts = periods(values)
        ends = [*starts[1:], len(days)]
        means = [sum(values[a:b]) / (b - a) for a, b in zip(starts, ends)]
        return pd.DataFrame({"market_id": market["market_id"].iloc[0], "period": range(1, len(starts) + 1),
                             "first_day": [days[a] for a in starts], "last_day": [days[b - 1] for b in ends], "mean_cents": means,
                             "change_cents": [None, *(b - a for a, b in zip(means, means[1:]))]})

    return daily.groupBy("market_id").applyInPandas(shifts, SHIFT_COLUMNS)


def revenue_level_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return revenue_level_shifts(read_table(spark, root, "purchases"))
