import re
import unicodedata

import pytest
import regex
from pyspark.sql import functions as F

from souk.functions import text
from souk.plans import reviews as rv
from souk.sources.tables import Tables
from tests.compare import assert_matches, duckdb_frame

WORD = regex.compile(r"[\p{L}\p{Nd}]+")


def norm(t):
    return " ".join(unicodedata.normalize("NFC", t).lower().split())


@pytest.fixture(scope="module")
def raw(root):
    return duckdb_frame(root, "SELECT * FROM reviews")


def test_verified_matches_sql(spark, root):
    assert_matches(rv.verified_reviews_job(spark, root), root, rv.VERIFIED_REVIEWS_SQL, ["review_id"])


def test_exact_duplicates_match_python(spark, root, raw):
    got = rv.review_exact_duplicates_job(spark, root).toPandas()
    raw = raw.assign(n=raw.body.map(norm))
    groups = raw.groupby("n")
    want = {}
    for _, g in groups:
        if len(g) < 2:
            continue
        keep = g.sort_values(["submitted_at", "review_id"]).review_id.iloc[0]
        for rid in g.review_id:
            want[int(rid)] = (int(keep), len(g), g.product_id.nunique())
    have = {int(r.review_id): (int(r.keep_id), int(r.group_size), int(r.n_products))
            for r in got.itertuples()}
    assert have == want and len(want) > 0


def _shingles(text):
    w = WORD.findall(norm(text))
    if len(w) < 5:
        return {" ".join(w)}
    return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}


def test_near_duplicates_exact_and_recall(spark, root, raw):
    got = rv.review_near_duplicates_job(spark, root).toPandas()
    sets = {int(r.review_id): _shingles(r.body) for r in raw.itertuples()}
    ids = sorted(sets)
    want = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            sa, sb = sets[a], sets[b]
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.8:
                want[(a, b)] = j
    have = {(int(r.review_a), int(r.review_b)): r.similarity for r in got.itertuples()}
    assert len(have) == len(got), "no pair twice"
    for k, s in have.items():
        assert k in want and abs(want[k] - s) < 1e-9
    assert len(have) >= 0.95 * len(want) and len(want) > 0


def test_pii_redaction_matches_python(spark, root, raw):
    email = regex.compile(rv.EMAIL_PATTERN)
    phone = regex.compile(rv.PHONE_PATTERN)
    both = regex.compile(f"(?:{rv.EMAIL_PATTERN})|(?:{rv.PHONE_PATTERN})")

    def mask(t):
        if t is None:
            return None, 0, 0
        ne = np_ = 0
        out = []
        last = 0
        for m in both.finditer(t):
            out.append(t[last:m.start()])
            if email.fullmatch(m.group(0)):
                out.append("[email]")
                ne += 1
            else:
                out.append("[phone]")
                np_ += 1
            last = m.end()
        out.append(t[last:])
        return "".join(out), ne, np_

    got = rv.review_pii_redaction_job(spark, root).toPandas().set_index("review_id")
    total = 0
    for r in raw.itertuples():
        b, be, bp = mask(r.body)
        t, te, tp = mask(r.title)
        g = got.loc[r.review_id]
        assert g.body_redacted == b
        assert (g.title_redacted if g.title_redacted is not None else None) == t
        assert (g.n_emails, g.n_phones) == (be + te, bp + tp)
        total += be + bp
    assert total > 0


def test_keyword_search_ranks(spark, root, raw):
    q = "write me"
    got = rv.review_keyword_search(Tables(spark, root).reviews, q).toPandas()
    terms = set(rv.query_words(q))
    rows = []
    for r in raw.itertuples():
        w = WORD.findall(norm(r.body))
        if terms <= set(w):
            rows.append((-sum(1 for x in w if x in terms), int(r.review_id)))
    rows.sort()
    assert [int(x) for x in got.sort_values("rank").review_id] == [rid for _, rid in rows]
    assert list(got.sort_values("rank")["rank"]) == list(range(1, len(rows) + 1))


def test_term_stats_top_word(spark, root, raw):
    import math
    got = rv.review_term_stats_job(spark, root).toPandas()
    r = raw[raw.lang.notna()]
    for lang, g in r.groupby("lang"):
        tf, df = {}, {}
        for body in g.body:
            w = WORD.findall(norm(body))
            for x in w:
                tf[x] = tf.get(x, 0) + 1
            for x in set(w):
                df[x] = df.get(x, 0) + 1
        n = len(g)
        best = sorted(tf, key=lambda x: (-tf[x] * math.log(n / df[x]), x))[:20]
        have = list(got[got.lang == lang].sort_values("rank").word)
        assert have == best


def test_only_texts_that_may_change_are_composed_in_python(spark, monkeypatch):
    texts = ["plain", "café", "café", "’", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    got = {r.id: r.n for r in rows.select("id", text.nfc("t").alias("n")).collect()}
    assert got == {i: t and unicodedata.normalize("NFC", t) for i, t in enumerate(texts)}
    monkeypatch.setattr(text, "_compose", F.pandas_udf(lambda s: s.map(lambda t: t and "composed"), "string"))
    got = {r.id: r.n for r in rows.select("id", text.nfc("t").alias("n")).collect()}
    assert got == {0: "plain", 1: "café", 2: "composed", 3: "composed", 4: "", 5: None}
