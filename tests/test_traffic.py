"""Visitor counts, table layout, open sessions, survival and revenue shifts."""

import itertools
import math
import random
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from souk.plans import capacity, event_layout, level_shifts, survival, visitors
from souk.sources.tables import read_table
from tests.compare import assert_matches, duckdb_frame


@pytest.mark.parametrize("job,sql,key", [
    (capacity.peak_concurrent_sessions_job, capacity.PEAK_CONCURRENT_SESSIONS_SQL, ["day"]),
    (survival.second_purchase_survival_job, survival.SECOND_PURCHASE_SURVIVAL_SQL, ["market_id", "days"])], ids=["peaks", "survival"])
def test_matches_reference_sql(spark, root, job, sql, key):
    assert_matches(job(spark, root), root, sql, key)


def test_visitors_close_to_exact_counts_after_late_events(spark, root, tmp_path):
    events, markets = read_table(spark, root, "site_events"), read_table(spark, root, "markets")
    late = F.pmod(F.xxhash64("event_id"), F.lit(4)) == 0
    for part in (events.filter(~late), events.filter(late), events.filter("event_id % 9 = 0")):
        stored = visitors.load_visitors(spark, part, str(tmp_path / "v"))
    assert stored.groupBy("market_id", "day").count().filter("count > 1").isEmpty()
    key = ["market_id", "day"]
    got = visitors.rolling_visitors(stored, markets).toPandas().assign(day=lambda d: pd.to_datetime(d["day"])).set_index(key)
    want = duckdb_frame(root, visitors.ROLLING_VISITORS_SQL).assign(day=lambda d: pd.to_datetime(d["day"])).set_index(key)
    assert len(got) == len(want) == 12 * 90
    for column in want.columns:
        exact, estimate = want[column], got[column].reindex(want.index)
        assert ((exact - estimate).abs() <= exact.where(exact > 1000, 1000) * 0.05).all()
    at_once = visitors.rolling_visitors(visitors.visitor_summaries(events.unionAll(events)), markets).toPandas()
    assert at_once.assign(day=pd.to_datetime(at_once["day"])).set_index(key).reindex(got.index).equals(got)


def test_each_filter_skips_most_of_the_event_table(spark, root, tmp_path):
    got = event_layout.write_event_layout(read_table(spark, root, "site_events"), str(tmp_path / "e")).toPandas()
    clean = duckdb_frame(root, "WITH " + visitors.CLEAN_EVENTS + " SELECT event_id FROM clean")
    assert sorted(got.event_id) == sorted(clean.event_id)
    rows = got.groupby("file").size()
    assert len(rows) <= 1000 and rows.max() <= 0.01 * len(got)
    got["day"] = got.event_time.dt.floor("D")
    for column in ("day", "market_id", "product_id"):
        ranges = got.groupby("file")[column].agg(["min", "max"])
        read = [rows[(ranges["min"] <= v) & (ranges["max"] >= v)].sum() for v in got[column].dropna().unique()]
        assert sum(read) / len(read) <= 0.3 * len(got), column


def test_open_sessions_at_midnight_and_in_ties(spark):
    day = 86_400_000_000
    pick = random.Random(1)
    rows = [(a, a + pick.choice([0, 0, 5, 10**9, 2 * day])) for a in (pick.randrange(40) * 10**10 for _ in range(60))]
    rows += [(3 * day, 3 * day), (3 * day - 1, 3 * day), (7 * day - 5, 9 * day)]
    got = {r.at: r.open for r in capacity.open_sessions(spark.createDataFrame(rows, "first long, last long")).collect()}
    instants = {a for a, _ in rows} | {n * day for a, b in rows for n in range(a // day + 1, b // day + 1)}
    assert got == {t: sum(a <= t <= b for a, b in rows) for t in instants}


def test_periods_against_all_cuts():
    pick = random.Random(2)
    cases = [[pick.choice([0, 100]) + pick.randrange(30) for _ in range(12)] for _ in range(10)]
    cases += [[5] * 12, [0, 9] * 6, [0] * 6 + [90] * 6, [0] * 4 + [9] * 4 + [0] * 4]
    for values in cases:
        n, options = len(values), []
        noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
        for k in range(4):
            for cuts in itertools.combinations(range(1, n), k):
                edges = [0, *cuts, n]
                parts = [values[a:b] for a, b in zip(edges, edges[1:])]
                if min(map(len, parts)) >= 3:
                    cost = sum(sum((v - Fraction(sum(p), len(p))) ** 2 for v in p) for p in parts)
                    options.append((round(float(cost) + 2 * math.log(n) * noise * (k + 1), 6), k, edges[:-1]))
        assert level_shifts.periods(values, 3) == min(options)[2]


def test_shifts_cover_all_days(spark, root):
    got = level_shifts.revenue_level_shifts_job(spark, root).toPandas().sort_values(["market_id", "period"])
    for _, market in got.groupby("market_id"):
        assert (market.last_day - market.first_day).map(lambda d: d.days + 1).sum() == 90
        assert market.change_cents.isna().sum() == 1 and market.mean_cents.diff().dropna().tolist() == pytest.approx(market.change_cents.dropna().tolist())
