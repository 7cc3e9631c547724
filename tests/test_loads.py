from pyspark.sql import functions as F

from souk.plans import loads as ld
from souk.session import output_dir
from tests.compare import assert_matches, duckdb_frame


def test_batch_ingest_is_idempotent_and_quarantines(spark, root):
    table = output_dir(spark, root, "t_events_clean")
    quarantine = output_dir(spark, root, "t_events_quarantine")
    first = ld.events_batch_ingest(spark, root, table, quarantine).count()
    again = ld.events_batch_ingest(spark, root, table, quarantine)
    assert again.count() == first
    assert again.select("event_id").distinct().count() == first
    q = spark.read.parquet(quarantine)
    assert q.filter(F.col("reason").isNull()).count() == 0 and q.count() > 0
    raw = duckdb_frame(root, "SELECT count(*) AS n FROM site_events").n[0]
    dups = duckdb_frame(root, "SELECT count(*) - count(DISTINCT event_id) AS d FROM site_events").d[0]
    assert first + q.count() <= raw and first + q.count() >= raw - dups


def test_partitioned_export_matches_sql(spark, root):
    out = ld.events_partitioned_export(spark, root, output_dir(spark, root, "t_export"))
    assert_matches(out, root, ld.EVENTS_PARTITIONED_EXPORT_SQL, ["event_date", "market_id", "event_type"])


def test_compaction_keeps_rows_and_bounds_files(spark, root):
    table = output_dir(spark, root, "t_compacted")
    target = 64 << 10
    out = ld.event_files_compaction(spark, root, table, target_bytes=target, verify=True).toPandas()
    assert (out.n_rows == out.n_events).all()
    sizes = ld.partition_files(spark, f"{table}/{ld.current_version(spark, table)}", "event_date")
    for d, (files, size) in sizes.items():
        assert files <= -(-size // target) + 1
    assert out.n_rows.sum() == ld.read_versioned(spark, table).count()


def test_incremental_equals_full(spark, root):
    from souk.sources.tables import read_table
    purchases = read_table(spark, root, "purchases")
    products = read_table(spark, root, "products")
    table = output_dir(spark, root, "t_daily_revenue_once")
    ld.update_daily_revenue(spark, purchases, products, table)
    assert_matches(ld.read_daily_revenue(spark, table), root, ld.DAILY_MERCHANT_REVENUE_SQL,
                   ["day", "merchant_id"])
