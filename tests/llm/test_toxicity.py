"""The classifier chain on made-up texts with planted words, judged on rows it has not seen."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from souk.llm.texts import read
from souk.llm.toxicity import fit_chain, labelled_documents, toxicity_job


def test_later_categories_use_earlier_ones(spark):
    pick = random.Random(0)
    rows = []
    for i in range(600):
        text = [f"word{pick.randrange(300)}" for _ in range(60)]
        rude = pick.random() < 0.3
        if rude:
            text[pick.randrange(60)] = pick.choice(["Grumf!", "(snark)"])  # invented insults
        rows.append((i, " ".join(text), int(rude), int(rude)))
    labelled = spark.createDataFrame(rows, "id long, text string, is_rude int, is_toxic int")
    chain = fit_chain(labelled.filter("id < 400"), ("rude", "toxic"))
    assert chain.models[1].numFeatures == chain.models[0].numFeatures + 1
    odd = spark.createDataFrame([(-1, None, 0, 0), (-2, "", 0, 0), (-3, "grumf " * 4000, 1, 1)], labelled.schema)
    scored = chain.score(labelled.filter("id >= 400").unionByName(odd).withColumn("features", F.lit("x"))).collect()
    assert len(scored) == 203
    assert sum((r.toxic >= 0.5) == bool(r.row.is_toxic) for r in scored) >= 200


def test_held_out_documents(spark):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, "sf0.1")
    labelled = labelled_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))
    chain = fit_chain(labelled.filter("id % 4 != 0"))
    wrong = chain.score(labelled.filter("id % 4 = 0")).groupBy("row.is_toxic").agg(
        F.count("*").alias("n"), F.sum((F.col("toxic") >= 0.5).cast("int")).alias("rejected")).collect()
    share = {r.is_toxic: r.rejected / r.n for r in wrong}
    # Some 300 toxic rows in four languages teach most of the words, not all.
    assert share[1] > 0.89 and share[0] < 0.01, share
    assert toxicity_job(spark, os.path.join(root, "sf0.001")).count() == 200


@pytest.mark.parametrize("labels", [[], [(1, None, None)], [(1, 1, 0)]])
def test_few_or_no_labels_reject_nothing(spark, tmp_path, labels):
    spark.createDataFrame([(1, "some words"), (2, None), (3, "")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert [r.rejected for r in toxicity_job(spark, str(tmp_path)).collect()] == [False] * 3
    kept = corpus_pipeline.reject_toxic(spark, read(spark, str(tmp_path), "documents"), str(tmp_path))
    assert kept.count() == 3
