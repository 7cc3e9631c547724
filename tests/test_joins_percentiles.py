"""Joins with missing keys, and percentiles of few and of many groups."""

import random

import pytest
from pyspark.sql import functions as F

from souk.operators.joins import left_join_spread
from souk.operators.percentiles import exact_percentiles


@pytest.fixture
def shuffled_joins(spark):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_rows_without_a_key_are_spread_and_match_nothing(spark, shuffled_joins):
    left = spark.range(4000).select(F.col("id").alias("event"), F.when(F.col("id") % 4 == 0, F.col("id") % 40).alias("key"))
    right = spark.createDataFrame([(0, "zero"), (4, "four"), (5, "five"), (None, "none")], "key long, name string")
    out = left_join_spread(left, right, "key", "event")
    assert out.columns == ["key", "event", "name"]
    got = {r.event: (r.key, r.name) for r in out.collect()}
    names = {0: "zero", 4: "four"}
    assert got == {i: (i % 40, names.get(i % 40)) if i % 4 == 0 else (None, None) for i in range(4000)}
    missing = out.filter("key is null").groupBy(F.spark_partition_id()).count().collect()
    assert len(missing) == 8 and max(r["count"] for r in missing) < 600


@pytest.mark.parametrize("broadcast_groups", [0, 100])
def test_percentiles_by_nearest_rank(spark, monkeypatch, broadcast_groups):
    monkeypatch.setattr("souk.operators.percentiles.BROADCAST_GROUPS", broadcast_groups)
    pick = random.Random(3)
    values = {"a": [pick.randrange(1000) for _ in range(3001)], "b": [7], "c": [1, 1, 2, None], "d": [None]}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v long")
    got = {r.g: (r.n, r.p1, r.p50, r.p99) for r in exact_percentiles(rows, ["g"], "v", [1, 50, 99]).collect()}
    want = {}
    for group, held in values.items():
        held = sorted(v for v in held if v is not None)
        if held:
            want[group] = len(held), *(held[-(-q * len(held) // 100) - 1] for q in (1, 50, 99))
    assert got == want
