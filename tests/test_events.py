import pytest
from pyspark.sql import functions as F

from souk.plans import events as e
from tests.compare import assert_matches, duckdb_frame

CASES = [
    (e.sessionize_events_job, e.SESSIONIZE_EVENTS_SQL, ["device_id", "session_start"]),
    (e.bounce_rate_by_landing_page_job, e.BOUNCE_RATE_BY_LANDING_PAGE_SQL, ["landing_path"]),
    (e.checkout_funnel_job, e.CHECKOUT_FUNNEL_SQL, ["day"]),
    (e.last_view_before_purchase_job, e.LAST_VIEW_BEFORE_PURCHASE_SQL, ["event_id"]),
    (e.utm_attribution_job, e.UTM_ATTRIBUTION_SQL, ["utm_source", "model"]),
    (e.url_host_path_stats_job, e.URL_HOST_PATH_STATS_SQL, ["host", "section"]),
    (e.product_view_counts_job, e.PRODUCT_VIEW_COUNTS_SQL, ["product_id", "day"]),
    (e.events_enriched_job, e.EVENTS_ENRICHED_SQL, ["event_id"]),
    (e.bot_devices_job, e.BOT_DEVICES_SQL, ["device_id"]),
    (e.local_hour_activity_job, e.LOCAL_HOUR_ACTIVITY_SQL, ["market_id", "weekday", "hour"]),
    (e.event_lateness_profile_job, e.EVENT_LATENESS_PROFILE_SQL, ["day"]),
    (e.cart_abandonment_job, e.CART_ABANDONMENT_SQL, ["device_id", "session_start", "product_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, root, job, sql, key):
    assert_matches(job(spark, root), root, sql, key)


def test_props_inventory(spark):
    props = ['{"a": 1, "b": {"c": "x"}}', '{"a": 2, "b": {"c": "y"}}', '{"a": null, "l": [{"z": 1}]}', "{}", '{"a": 1', "[1]", None]
    rows = spark.createDataFrame([(" Search", p) for p in props], "event_type string, props string")
    got = {(r.key_path, r.json_type): r.n_rows for r in e.props_schema_inventory(rows).collect()}
    assert got == {("a", "number"): 2, ("b", "object"): 2, ("b.c", "string"): 2, ("a", "null"): 1, ("l", "array"): 1,
                   ("<invalid>", None): 2, ("<null>", None): 1}
