"""Published tables after reruns with more input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from souk.plans.loads import daily_merchant_revenue, read_daily_revenue, read_versioned, update_daily_revenue
from souk.plans.runs import add_run, gather_runs, last_rows, read_runs, whole_runs
from souk.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, root):
    return Tables(spark, root)


def same(a, b):
    return a.select(*b.columns).exceptAll(b).isEmpty() and b.exceptAll(a.select(*b.columns)).isEmpty()


def test_many_runs_are_gathered(spark, tmp_path):
    table, frame = str(tmp_path / "t"), lambda rows: spark.createDataFrame(rows, "id long, name string")
    for i in range(4):
        add_run(spark, table, frame([(i, "once"), (9, f"run {i}")]))
    for _ in range(2):
        gather_runs(spark, table, last_rows(read_runs(spark, table), "id"), runs=3)
    assert {r.id: r.name for r in read_runs(spark, table).collect()} == {0: "once", 1: "once", 2: "once", 3: "once", 9: "run 3"}
    assert spark.read.parquet(f"{table}/run=1").isEmpty() and whole_runs(spark, table) == [5]


def test_late_purchase_version_reaches_daily_revenue(spark, tables, tmp_path):
    late = F.pmod(F.xxhash64("purchase_id", "updated_at"), F.lit(5)) == 0  # some older than those loaded first
    path = str(tmp_path / "r")
    update_daily_revenue(spark, tables.purchases.filter(~late), tables.products, path)
    assert update_daily_revenue(spark, tables.purchases, tables.products, path) > 0
    assert same(read_daily_revenue(spark, path), daily_merchant_revenue(tables.purchases, tables.products))
    assert update_daily_revenue(spark, tables.purchases, tables.products, path) == 0
