"""DuckDB SQL fragments shared by the reference SQL of several jobs.

The reference SQL states, independently of Spark, what a job returns; tests
run it over the same Parquet tables and compare.
"""

# Latest version of each purchase.
CURRENT = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) AS rn
    FROM purchases) WHERE rn = 1)"""

# Goods of a purchase: quantity x unit price over lines with quantity > 0 and a price.
GOODS = ("coalesce(list_sum(list_transform(list_filter(lines, lambda l: l.quantity > 0 "
         "AND l.unit_price_cents IS NOT NULL), lambda l: l.quantity::BIGINT * l.unit_price_cents)), 0)")

# Current purchases that count as revenue, with their goods.
KEPT = CURRENT + f""",
kept AS (SELECT *, {GOODS} AS goods_cents FROM cur WHERE status IN ('paid', 'shipped'))"""

# Valid lines of kept purchases.
KEPT_LINES = KEPT + """,
klines AS (
  SELECT k.* EXCLUDE (lines), l.product_id, l.quantity, l.unit_price_cents,
         l.quantity::BIGINT * l.unit_price_cents AS amount_cents
  FROM (SELECT *, unnest(lines) AS l FROM kept) k
  WHERE l.quantity > 0 AND l.unit_price_cents IS NOT NULL)"""

# Clean events: known type, first received copy per event_id.
CLEAN_EVENTS = """clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (lower(trim(event_type)) AS event_type),
           row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
    FROM site_events
    WHERE lower(trim(event_type)) IN ('page_view', 'product_view', 'search', 'add_to_cart',
                                      'remove_from_cart', 'checkout_start', 'purchase'))
  WHERE rn = 1)"""


def utc_day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def utc_week(col: str) -> str:
    return f"CAST(date_trunc('week', {utc_day(col)}) AS DATE)"


def title_case(expr: str) -> str:
    return f"(upper(substr({expr}, 1, 1)) || lower(substr({expr}, 2)))"


def top_of(path: str) -> str:
    return title_case(f"trim(split_part({path}, '>', 1))")
