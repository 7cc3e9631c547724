"""Source divergence against its definition, term by term, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from souk.llm import source_divergence as sd

SCHEMA = "doc_id long, text string, lang string, source string, term string, value long"


def plain(rows, leading=200):
    """The whole result, written as the definition reads."""
    used, documents, groups, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups[lang].add(source)
        used[lang, source].update(terms)
        documents[lang].update(set(terms))
        langs[lang].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        share = lambda counts, t, n: 1 + 10**9 * (counts[t] + 1) // (n + len(kept))
        shares = lambda counts: {t: share(counts, t, sum(counts[k] for k in kept)) for t in kept}
        far = lambda p, q: (p - q) ** 2 // q
        p, whole = {s: shares(used[lang, s]) for s in sources}, shares(langs[lang])
        order = lambda rows: sorted(rows, key=lambda r: (-r[1], r[0].encode()))
        for s in sources:
            pairs = [(o, sum(far(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, far(p[s][t], whole[t])) for t in kept if used[lang, s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", order(pairs)), ("term", order(terms)[:leading])):
                out += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(found, 1)]
    return sorted(out)


def made_up(n, seed=3):
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdeÄéß漢") for _ in range(pick.randint(1, 4))) for _ in range(400)]
    rows = [(i, pick.choice([" ", "-", "7"]).join(pick.choice(words[:pick.choice([9, 90, 400])]) for _ in range(pick.randint(0, 80))).title(),
             pick.choice(["en", "de", None]), pick.choice(["a", "b", "é", "z", None, ""]), "x", 1) for i in range(n)]
    return rows + [(n, None, "fr", "alone", None, None), (n + 1, "two words", "xx", "a", None, None), (n + 2, "", "xx", "b", None, None),
                   (n + 3, "Long TEXT " * 50_000, "en", "a", None, None)] + rows[:20]


def test_result_follows_the_definition(spark):
    rows = made_up(300)
    got = sd.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_blocks_that_fill_up_lose_nothing(monkeypatch):
    monkeypatch.setattr(sd, "POSTINGS", 50)
    monkeypatch.setattr(sd, "RUN_ROWS", 7)
    rows = [(lang or "", source or "", text or "") for _, text, lang, source, *_ in made_up(100)[:100]]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i:i + 9])], ["lang", "source", "text"]) for i in range(0, 100, 9)]
    runs = list(sd._block_runs(iter(batches)))
    assert len(runs) > 20
    rows_in_order = pa.Table.from_batches(runs).sort_by([("lang", "ascending"), ("term", "ascending")])
    got = {(r["lang"], r["term"]): (r["documents"], dict(zip(r["sources"], r["counts"])))
           for batch in sd._merge_runs(iter(rows_in_order.to_batches(max_chunksize=11)), 1) for r in batch.to_pylist()}
    want = defaultdict(lambda: [0, Counter()])
    for lang, source, text in rows:
        terms = text.encode().translate(sd.TERMS).decode().split()
        for term in set(terms):
            want[lang, term][0] += 1
            want[lang, term][1][source] += terms.count(term)
    assert got == {k: (n, dict(c)) for k, (n, c) in want.items()}


def test_shares_of_very_large_counts(spark):
    total, terms = 10**13 + 7, 10**6 + 3
    counts = [0, 1, 999, 123_456_789_012, total]
    df = spark.createDataFrame([(c,) for c in counts], "n long").select(sd.share(F.col("n"), F.lit(total), F.lit(terms)))
    assert [r[0] for r in df.collect()] == [1 + 10**9 * (c + 1) // (total + terms) for c in counts]


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
