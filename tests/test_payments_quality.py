import pytest

from souk.plans import payments as p
from souk.plans import quality as q
from tests.compare import assert_matches, duckdb_frame

CASES = [
    (p.payments_reconcile_job, p.PAYMENTS_RECONCILE_SQL, ["purchase_id"]),
    (p.purchases_without_approved_payment_job, p.PURCHASES_WITHOUT_APPROVED_PAYMENT_SQL, ["purchase_id"]),
    (p.payment_retry_chains_job, p.PAYMENT_RETRY_CHAINS_SQL, ["purchase_id"]),
    (p.purchase_payment_latency_job, p.PURCHASE_PAYMENT_LATENCY_SQL, ["payment_id"]),
    (q.orphan_references_report_job, q.ORPHAN_REFERENCES_REPORT_SQL, ["reference"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, root, job, sql, key):
    assert_matches(job(spark, root), root, sql, key)


def test_profile_counts_match_duckdb(spark, root):
    got = q.data_quality_profile_job(spark, root).toPandas()
    assert got.groupby("table_name").size().to_dict()["purchases"] == 11
    for table, column in [("site_events", "event_type"), ("purchases", "coupon_code"),
                          ("shoppers", "email"), ("products", "price_cents")]:
        row = got[(got.table_name == table) & (got.column_name == column)].iloc[0]
        want = duckdb_frame(root, f"SELECT count(*) AS n, count(*) - count({column}) AS nulls, "
                                  f"count(DISTINCT {column}) AS nd, CAST(min({column}) AS VARCHAR) AS mn, "
                                  f"CAST(max({column}) AS VARCHAR) AS mx FROM {table}").iloc[0]
        assert (row.n_rows, row.n_nulls, row.n_distinct) == (want.n, want.nulls, want.nd)
        assert row.min_value == want.mn and row.max_value == want.mx
    lines = got[(got.table_name == "purchases") & (got.column_name == "lines")].iloc[0]
    want = duckdb_frame(root, "SELECT count(DISTINCT lines) AS nd FROM purchases").iloc[0]
    assert lines.n_distinct == want.nd and lines.min_value is None


def test_lists_that_hold_nulls_are_told_apart(spark):
    lists = [[1], [1, None], [None, 1], [1, None], [], None, [None]]
    lines = [[(1, None)], [(None, 1)], [None], [(None, None)], [(1, None)], [], None]
    df = spark.createDataFrame(list(zip(lists, lines)), "a array<int>, b array<struct<x: int, y: int>>")
    got = {r.column_name: (r.n_rows, r.n_nulls, r.n_distinct, r.min_value) for r in q.profile_table(df, "t").collect()}
    assert got == {"a": (7, 1, 5, None), "b": (7, 1, 5, None)}
