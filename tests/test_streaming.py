"""Streams over small files made up for these tests, several files to a micro-batch."""

import datetime as dt

import pytest

from souk.session import use_utc
from souk.sources.tables import schema_of
from souk.streaming import upserts as su

UTC = dt.timezone.utc


def at(hour, minute=0):
    return dt.datetime(2026, 1, 5, hour, minute, tzinfo=UTC)


def frame(spark, table, rows):
    names = spark.createDataFrame([], schema_of(table)).columns
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema_of(table))


def write_rows(spark, folder, table, rows):
    """One file of ``rows`` (dicts; missing columns are null)."""
    frame(spark, table, rows).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def folders(spark, tmp_path):
    use_utc(spark)
    (tmp_path / "feed").mkdir()
    return [str(tmp_path / name) for name in ("feed", "table", "late", "checkpoint")]


def event(event_id, time, received, event_type="page_view"):
    return {"event_id": event_id, "event_time": time, "received_at": received, "event_type": event_type}


def test_keyed_table_rewrites_only_touched_buckets(spark, folders, tmp_path):
    table = folders[1]
    columns = "id long, name string, deleted boolean"
    su.merge_changes(spark.createDataFrame([(i, "old", False) for i in range(500)], columns), table, "id", su.INITIAL)
    for _ in range(2):  # the second time as after a failure
        su.merge_changes(spark.createDataFrame([(7, "new", False), (8, None, True)], columns), table, "id", 0)
    got = {r.id: r.name for r in su.read_latest(spark, table).collect()}
    assert got == {i: "old" for i in range(500) if i not in (7, 8)} | {7: "new"}
    assert len(list((tmp_path / "table" / "v=0").glob("bucket=*"))) <= 2


def test_keyed_table_gets_more_buckets_as_it_grows(spark, folders, tmp_path, monkeypatch):
    monkeypatch.setattr(su, "BUCKETS", 2)
    monkeypatch.setattr(su, "BUCKET_ROWS", 50)
    table, columns = folders[1], "id long, name string, deleted boolean"
    written = lambda v: len(list((tmp_path / "table" / f"v={v}").glob("bucket=*")))
    su.merge_changes(spark.createDataFrame([(i, "a", False) for i in range(90)], columns), table, "id", su.INITIAL)
    su.merge_changes(spark.createDataFrame([(i, "b", i == 5) for i in range(5, 105)], columns), table, "id", 0)
    su.merge_changes(spark.createDataFrame([(1, "c", False)], columns), table, "id", 1)
    su.merge_changes(spark.createDataFrame([], columns), table, "id", 2)
    assert (written(su.INITIAL), written(0), written(1)) == (2, 8, 1)
    want = {i: "a" for i in range(5)} | {i: "b" for i in range(6, 105)} | {1: "c"}
    rows = su.read_latest(spark, table).collect()
    assert {r.id: r.name for r in rows} == want and len(rows) == len(want)
