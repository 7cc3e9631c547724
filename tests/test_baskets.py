import numpy as np
import pytest

from souk.plans import baskets as b
from tests.compare import assert_matches, duckdb_frame

CASES = [
    (b.association_rules_job, b.ASSOCIATION_RULES_SQL, ["antecedent", "consequent"]),
    (b.frequent_itemsets_job, b.FREQUENT_ITEMSETS_SQL, ["items"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, root, job, sql, key):
    assert_matches(job(spark, root), root, sql, key)


def test_pagerank_is_stationary(spark, root):
    got = b.copurchase_pagerank_job(spark, root).toPandas()
    pairs = duckdb_frame(root, b._BASKETS_SQL + """
        SELECT x.item AS a, y.item AS b, count(*) AS w FROM bi x JOIN bi y
        ON x.purchase_id = y.purchase_id AND x.item <> y.item GROUP BY 1, 2""")
    nodes = sorted(set(pairs.a))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, bb, w in pairs.itertuples(index=False):
        m[idx[bb], idx[a]] += w
    m = m / m.sum(axis=0, keepdims=True)
    pr = np.full(n, 1.0 / n)
    for _ in range(2000):
        pr = 0.15 / n + 0.85 * m @ pr
    have = got.set_index("product_id")
    assert len(have) == n
    assert abs(have.pagerank.sum() - 1) < 1e-9
    for v, i in idx.items():
        assert abs(have.pagerank[v] - pr[i]) <= 1e-6 * pr[i]
    deg = pairs.groupby("a").size()
    assert (have.degree.sort_index().values == deg.sort_index().values).all()
