"""Every stage of the corpus pipeline on made-up documents with one fault each."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from souk.llm.texts import read


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


def test_faults_go_and_clean_documents_stay(spark, folder):
    pick = random.Random(4)
    words = lambda n: " ".join("".join(pick.choice("abdeilmnorst") for _ in range(pick.randrange(3, 9))) for _ in range(n))
    item = read(spark, folder, "benchmark").first().text
    passage, copied, short = words(80), words(200), words(55)
    rows = [(1, words(150)), (2, copied), (3, copied), (4, words(40) + " " + passage + " " + words(40)), (5, passage + " " + words(60)),
            (6, words(20) + " " + item), (7, None), (None, words(50)), (8, words(99)), (8, words(99)),
            (9, words(70) + " " + short + " " + words(30)), (10, short + " " + words(120))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, kept string")
    stages = dict(corpus_pipeline.STAGES)
    unique = stages["near duplicates"](spark, docs, folder)
    assert sorted(map(str, (r.doc_id for r in unique.collect()))) == sorted("1 2 4 5 6 7 None 8 8 9 10".split())
    cut = stages["repeated text"](spark, unique, folder)
    texts = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == docs.columns and texts[1].text == rows[0][1]
    assert passage[200:300] not in texts[4].text + texts[5].text and texts[4].n_chars == len(texts[4].text) > 300
    assert len(short) < 400 and short[3:-3] not in texts[9].text + texts[10].text
    clean = stages["decontamination"](spark, cut, folder)
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted("1 2 4 5 7 None 8 8 9 10".split())
    assert stages["tokens"](spark, clean, folder).count() == 10


def test_toxicity_learns_from_labels_with_other_columns(spark, folder, monkeypatch):
    stage = dict(corpus_pipeline.STAGES)["toxicity"]
    docs = read(spark, folder, "documents")
    want = {r.doc_id for r in stage(spark, docs, folder).collect()}
    with_note = lambda spark, folder, table: read(spark, folder, table).withColumn("note", F.lit(None).cast("string"))
    monkeypatch.setattr(corpus_pipeline, "read", with_note)
    assert {r.doc_id for r in stage(spark, docs, folder).collect()} == want and len(want) < docs.count()


def test_whole_corpus(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert 0 < found.count() <= 200 and found.filter("doc_id is null").isEmpty()
