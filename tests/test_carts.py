"""Idle cart alerts on events made up for the test, in several micro-batches with a restart."""

from souk.session import use_utc
from souk.streaming.carts import alert_batch
from tests.test_streaming import at


def test_a_replayed_batch_finds_the_carts_as_they_were(spark, tmp_path):
    use_utc(spark)
    sink, carts = str(tmp_path / "alerts"), str(tmp_path / "carts")
    columns = "device_id string, idle_since timestamp, changes array<struct<event_time timestamp, event_id long, received_at timestamp, event_type string, product_id long>>"
    visit = lambda *changes: ("a", changes[-1][0], [(c[0], c[1], c[0], *c[2:]) for c in changes])
    batches = [
        [visit((at(9), 1, "add_to_cart", 5)), visit((at(12), 2, "add_to_cart", 3), (at(12), 3, "remove_from_cart", 3))],
        [visit((at(15), 4, "remove_from_cart", 5), (at(15), 5, "add_to_cart", 8))],
    ]
    for number in (0, 1, 1):
        alert_batch(spark.createDataFrame(batches[number], columns), number, sink, carts)
    got = sorted((r.idle_since.hour, r.product_ids) for r in spark.read.parquet(sink).collect())
    assert got == [(9, [5]), (12, [5]), (15, [8])]


def test_only_the_first_received_copy_of_a_change_counts(spark, tmp_path):
    columns = "device_id string, idle_since timestamp, changes array<struct<event_time timestamp, event_id long, received_at timestamp, event_type string, product_id long>>"
    copies = [(at(9), 1, at(10), "add_to_cart", 5), (at(9), 1, at(9), "add_to_cart", None), (at(9), 2, at(9), "add_to_cart", 7), (at(9), 2, at(10), "add_to_cart", 8)]
    alert_batch(spark.createDataFrame([("a", at(9), copies)], columns), 0, str(tmp_path / "alerts"), str(tmp_path / "carts"))
    assert [r.product_ids for r in spark.read.parquet(str(tmp_path / "alerts")).collect()] == [[7]]
