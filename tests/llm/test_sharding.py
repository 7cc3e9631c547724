"""Shards of nearly equal size, and slot maps that change little, on documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from souk.llm import sharding
from souk.plans.loads import current_version


def documents(spark, n, seed=1):
    pick = random.Random(seed)
    rows = [(i, "ä" * int(pick.paretovariate(1.2) * 20), "s", 1) for i in range(n)]
    rows += [(n, None, "s", 1), (n + 1, "", "s", 1), (None, "no id", "s", 1), (None, None, None, 1), (5, "again", "s", 1), (5, "again", "s", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, place int")


def shard_bytes(sizes, slot_map):
    rows = sizes.join(slot_map, "slot").groupBy("shard").agg(F.sum("n_bytes").alias("n")).collect()
    return {r.shard: r.n for r in rows}


def test_written_shards_hold_every_document_once(spark, tmp_path):
    docs = documents(spark, 2000)
    sizes = sharding.slot_sizes(docs)
    slot_map = sharding.balanced_map(sizes, 4)
    got = sharding.write_shards(docs, slot_map, sizes, str(tmp_path / "shards"))
    assert set(got.columns) == {*docs.columns, "_shard", "_place", "virtual_slot"}
    assert got.select(docs.columns).exceptAll(docs).isEmpty() and got.count() == docs.count()
    places = {}
    for r in got.select("_shard", "_place").collect():
        places.setdefault(r[0], []).append(r[1])
    assert {s: sorted(p) for s, p in places.items()} == {s: list(range(len(p))) for s, p in places.items()} and set(places) == {0, 1, 2, 3}


def test_shards_differ_by_less_than_one_slot(spark):
    sizes = sharding.slot_sizes(documents(spark, 3000), slots=512).cache()
    found = shard_bytes(sizes, sharding.balanced_map(sizes, 7))
    largest = sizes.agg(F.max("n_bytes")).first()[0]
    mean = sum(found.values()) / 7
    assert len(found) == 7 and max(found.values()) <= max(largest, mean * 1.01)


def test_a_new_shard_takes_slots_from_all_others(spark, tmp_path):
    sizes, table = sharding.slot_sizes(documents(spark, 5000)).cache(), str(tmp_path / "map")
    before = {r.slot: r.shard for r in sharding.rebalance(spark, table, sizes, 8).collect()}
    assert {r.slot: r.shard for r in sharding.rebalance(spark, table, sizes, 8).collect()} == before
    assert current_version(spark, table) == "v000001"
    after = sharding.rebalance(spark, table, sizes, 9)
    assert current_version(spark, table) == "v000002"
    moved = {r.slot: r.shard for r in after.collect() if before[r.slot] != r.shard}
    weight = {r.slot: r.n_bytes for r in sizes.collect()}
    total, found = sum(weight.values()), shard_bytes(sizes, after)
    assert max(found.values()) < 1.05 * total / 9 or max(found.values()) == max(weight.values())
    assert sum(weight[s] for s in moved) < 1.3 * total / 9 and sum(weight[s] for s, to in moved.items() if to != 8) < 0.1 * total


def test_shards_can_be_taken_away(spark):
    sizes = sharding.slot_sizes(documents(spark, 1000)).cache()
    wide = sharding.balanced_map(sizes, 6).cache()
    narrow = {r.slot: r.shard for r in sharding.balanced_map(sizes, 3, wide).collect()}
    assert len(narrow) == sharding.SLOTS and set(narrow.values()) == {0, 1, 2}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_few_documents(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, shard int").write.parquet(str(tmp_path / "documents.parquet"))
    got = sharding.sharded_documents_job(spark, str(tmp_path)).collect()
    assert [(r.doc_id, r.size, r.text_crc32, r.law, r.slot, r.grown_shard) for r in got] == [(i, 1, 0, "bytes", 0, None) for i, *_ in rows]
