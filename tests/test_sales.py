import pytest

from souk.plans import sales
from tests.compare import assert_matches

CASES = [
    (sales.fx_rates_daily_fill_job, sales.FX_RATES_DAILY_FILL_SQL, ["currency", "day"]),
    (sales.purchases_current_job, sales.PURCHASES_CURRENT_SQL, ["purchase_id"]),
    (sales.purchase_lines_fact_job, sales.PURCHASE_LINES_FACT_SQL, ["purchase_id", "line_no"]),
    (sales.revenue_by_market_usd_job, sales.REVENUE_BY_MARKET_USD_SQL, ["market_id", "month"]),
    (sales.merchant_category_rollup_job, sales.MERCHANT_CATEGORY_ROLLUP_SQL,
     ["market_id", "merchant_id", "top", "level"]),
    (sales.market_channel_cube_job, sales.MARKET_CHANNEL_CUBE_SQL,
     ["market_id", "channel", "status", "grouping_id"]),
    (sales.top_products_per_category_job, sales.TOP_PRODUCTS_PER_CATEGORY_SQL, ["top", "rank"]),
    (sales.merchant_revenue_rank_job, sales.MERCHANT_REVENUE_RANK_SQL, ["merchant_id"]),
    (sales.revenue_pivot_by_channel_job, sales.REVENUE_PIVOT_BY_CHANNEL_SQL,
     ["market_id", "week_start"]),
    (sales.coupon_usage_job, sales.COUPON_USAGE_SQL, ["coupon"]),
    (sales.basket_size_histogram_job, sales.BASKET_SIZE_HISTOGRAM_SQL, ["channel", "units"]),
    (sales.order_value_percentiles_job, sales.ORDER_VALUE_PERCENTILES_SQL, ["market_id"]),
    (sales.refund_rate_by_merchant_job, sales.REFUND_RATE_BY_MERCHANT_SQL, ["merchant_id"]),
    (sales.merchant_payouts_job, sales.MERCHANT_PAYOUTS_SQL, ["merchant_id", "week_start"]),
    (sales.daily_category_series_filled_job, sales.DAILY_CATEGORY_SERIES_FILLED_SQL, ["top", "day"]),
    (sales.revenue_moving_average_7d_job, sales.REVENUE_MOVING_AVERAGE_7D_SQL, ["market_id", "day"]),
    (sales.week_over_week_growth_job, sales.WEEK_OVER_WEEK_GROWTH_SQL, ["market_id", "week_start"]),
    (sales.revenue_anomalies_job, sales.REVENUE_ANOMALIES_SQL, ["market_id", "day"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, sql, key):
    assert_matches(job(spark, root), root, sql, key)
