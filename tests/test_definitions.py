"""Reports without reference SQL of their own, checked against their definitions worked out anew."""

import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from souk.plans import events, reviews, sales
from tests.compare import assert_matches, duckdb_frame

CLEAN = """clean AS (SELECT * FROM (
  SELECT * REPLACE (lower(trim(event_type)) AS event_type),
         row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS copy FROM site_events
  WHERE lower(trim(event_type)) IN ('page_view', 'product_view', 'search', 'add_to_cart',
                                    'remove_from_cart', 'checkout_start', 'purchase')) WHERE copy = 1)"""
SOLD = """sold AS (SELECT purchase_id, market_id, placed_at, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) AS age FROM purchases)
  WHERE age = 1 AND status IN ('paid', 'shipped')),
line AS (SELECT purchase_id, l.product_id AS product_id, l.quantity * l.unit_price_cents AS cents
  FROM (SELECT purchase_id, unnest(lines) AS l FROM sold) WHERE l.quantity > 0 AND l.unit_price_cents IS NOT NULL),
valued AS (SELECT s.purchase_id, s.market_id, s.placed_at, CAST(coalesce(sum(cents), 0) AS BIGINT) AS cents
  FROM sold s LEFT JOIN line USING (purchase_id) GROUP BY ALL)"""


@pytest.fixture(scope="module")
def review_rows(root):
    return duckdb_frame(root, "SELECT * FROM reviews ORDER BY submitted_at, review_id")


def plain(text):
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


def test_order_value_quantiles_are_within_a_hundredth_of_their_rank(spark, root):
    got = sales.approx_order_value_quantiles_job(spark, root).toPandas()
    want = duckdb_frame(root, f"""WITH {SOLD} SELECT market_id, CAST(date_trunc('week', placed_at) AS DATE) AS week,
                                  list_sort(list(cents)) AS v FROM valued GROUP BY ALL""")
    values = {(r.market_id, str(r.week)[:10]): np.asarray(r.v) for r in want.itertuples()}
    assert len(got) == len(values)
    for r in got.itertuples():
        v = values[r.market_id, str(r.week_start)[:10]]
        assert r.n == len(v)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            first, last = np.searchsorted(v, q, "left") + 1, np.searchsorted(v, q, "right")
            assert first <= last and first - 1 <= p * len(v) * 1.01 and last + 1 >= p * len(v) * 0.99


def test_distinct_devices_are_near_the_exact_count(spark, root):
    got = events.approx_distinct_devices_job(spark, root).toPandas()
    want = duckdb_frame(root, f"""WITH {CLEAN} SELECT market_id, CAST(event_time AS DATE) AS day,
                                  count(DISTINCT device_id) AS n FROM clean GROUP BY ALL""")
    exact = {(r.market_id, str(r.day)[:10]): r.n for r in want.itertuples()}
    assert len(got) == len(exact)
    for r in got.itertuples():
        n = exact[r.market_id, str(r.day)[:10]]
        assert abs(r.approx_devices - n) <= (0.05 * n if n > 1000 else 50)


def test_heavy_hitters(spark, root):
    got = {r.product_id: r.est_views for r in events.heavy_hitter_products_job(spark, root).collect()}
    views = duckdb_frame(root, f"""WITH {CLEAN} SELECT product_id, count(*) AS n FROM clean
                                   WHERE event_type = 'product_view' AND product_id IS NOT NULL GROUP BY 1""")
    n = dict(zip(views.product_id, views.n))
    total = sum(n.values())
    assert {p for p in n if n[p] >= 0.01 * total} <= set(got) <= {p for p in n if n[p] >= 0.009 * total}
    assert all(abs(got[p] - n[p]) <= 0.001 * total for p in got)


def test_stratified_sample_keeps_each_types_share(spark, root):
    first, again = (events.stratified_event_sample_job(spark, root).toPandas() for _ in range(2))
    assert set(first.event_id) == set(again.event_id) and first.event_id.is_unique
    n = duckdb_frame(root, f"WITH {CLEAN} SELECT event_type, count(*) AS n FROM clean GROUP BY 1")
    kept = first.event_type.value_counts()
    for r in n.itertuples():
        f = {"purchase": 1.0, "checkout_start": 0.5}.get(r.event_type, 0.01)
        assert abs(kept.get(r.event_type, 0) - f * r.n) <= 4 * (r.n * f * (1 - f)) ** 0.5 + 1


def test_category_rollup(spark, root):
    got = {r.node: (r.level, r.n_products, r.n_active, r.revenue_cents)
           for r in sales.category_path_rollup_job(spark, root).collect()}
    rows = duckdb_frame(root, f"""WITH {SOLD}, r AS (SELECT product_id, CAST(sum(cents) AS BIGINT) AS c FROM line GROUP BY 1)
                                  SELECT category_path AS path, coalesce(active, false) AS active, coalesce(c, 0) AS c
                                  FROM products LEFT JOIN r USING (product_id)""")
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows.itertuples():
        parts = [" ".join(w.capitalize() for w in p.split()) for p in r.path.split(">")]
        for level in range(1, len(parts) + 1):
            node = want[" > ".join(parts[:level])]
            node[0] = level
            node[1:] = node[1] + 1, node[2] + bool(r.active), node[3] + int(r.c)
    assert got == {node: tuple(v) for node, v in want.items()}


def test_market_report(spark, root):
    assert_matches(sales.daily_market_report_job(spark, root), root, f"""
        WITH {CLEAN}, {SOLD},
        d AS (SELECT market_id, currency, CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day FROM markets),
        e AS (SELECT market_id, CAST(event_time AS DATE) AS day, count(DISTINCT device_id) AS devices FROM clean GROUP BY ALL),
        p AS (SELECT market_id, CAST(placed_at AS DATE) AS day, count(*) AS purchases, CAST(sum(cents) AS BIGINT) AS c FROM valued GROUP BY ALL)
        SELECT market_id, day, coalesce(devices, 0) AS devices, coalesce(purchases, 0) AS purchases,
               coalesce(c, 0) AS revenue_local_cents,
               coalesce(c, 0) / 100 * (SELECT arg_max(usd_per_unit, rate_date) FROM fx_rates f
                                       WHERE f.currency = d.currency AND rate_date <= d.day) AS revenue_usd,
               CASE WHEN devices > 0 THEN coalesce(purchases, 0) / devices END AS conversion
        FROM d LEFT JOIN e USING (market_id, day) LEFT JOIN p USING (market_id, day)""", ["market_id", "day"])


def test_reviews_are_cleaned_and_linked_to_their_first_copy(spark, root, review_rows):
    got = {r.review_id: (r.body_clean, r.n_words, r.first_review_id, r.is_copy)
           for r in reviews.reviews_ingest_job(spark, root).collect()}
    clean, first = {}, {}
    for r in review_rows.sort_values("review_id").itertuples():
        body = regex.sub(r"[\p{L}\p{Nd}._%+-]+@(?:[\p{L}\p{Nd}-]+\.)+\p{L}{2,}", "[email]", unicodedata.normalize("NFC", r.body))
        body = regex.sub(r"\+\d(?:[ -]*\d){7,14}", "[phone]", body)
        clean[r.review_id] = " ".join(body.split())
        first.setdefault(clean[r.review_id].lower(), r.review_id)
    assert got == {i: (b, len(b.split()), first[b.lower()], first[b.lower()] != i) for i, b in clean.items()}


def test_rating_summary_leaves_copies_out(spark, root, review_rows):
    kept = review_rows.assign(key=review_rows.body.map(plain)).drop_duplicates("key")
    got = {r.product_id: r for r in reviews.product_rating_summary_job(spark, root).collect()}
    assert set(got) == set(kept.product_id)
    for product, g in kept.groupby("product_id"):
        r = got[product]
        assert (r.n_reviews, r.helpful_total) == (len(g), g.helpful_votes.sum())
        assert list(r.stars_hist) == [int((g.stars == s).sum()) for s in range(1, 6)]
        assert r.avg_stars == pytest.approx(g.stars.mean())
        assert r.damped == pytest.approx((g.stars.sum() + 15) / (len(g) + 5))


def test_bigram_counts(spark, root, review_rows):
    got = {(r.lang, r["rank"]): (r.bigram, r.n, r.n_reviews) for r in reviews.review_bigram_counts_job(spark, root).collect()}
    times, holders = defaultdict(Counter), defaultdict(Counter)
    for r in review_rows[review_rows.lang.notna()].itertuples():
        words = regex.findall(r"[\p{L}\p{Nd}]+", plain(r.body))
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        times[r.lang].update(pairs)
        holders[r.lang].update(set(pairs))
    want = {}
    for lang, counts in times.items():
        for rank, (pair, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:50], 1):
            want[lang, rank] = pair, n, holders[lang][pair]
    assert got == want
