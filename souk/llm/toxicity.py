"""Predict toxicity categories one after the other with a classifier chain.

Each category has a linear model over which words a text has. From the second category
on, a model also sees the probabilities of the earlier ones, so it can use that
categories go together. For training these come from models that had not seen the row
(out of fold); otherwise later models would trust them more than they can.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.texts import read

CATEGORIES = ("low_quality", "toxic")
REJECTED_FROM = 0.5  # probability of being toxic


def _words(text):
    """Distinct lower-cased runs of letters."""
    return F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+")), "")


@dataclass
class ToxicityChain:
    """Fitted models, in the order of ``categories``."""

    vocabulary: CountVectorizerModel
    models: list[LogisticRegressionModel | None]  # None where there was nothing to learn from
    categories: Sequence[str]

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """(row, one probability for each category); ``row`` holds all columns of ``documents``.

        A null text has no words, like an empty one, and gets the probability of such a text.
        A category without any labelled row has the probability 0 throughout.
        """
        scored = self.vocabulary.transform(documents.select(
            F.struct(*documents.columns).alias("row"), _words(F.col(text)).alias("words")))
        for i, model in enumerate(self.models):
            scored = _with_probability(scored, model, self.categories, i)
        return scored.select("row", *self.categories)


def _inputs(rows: DataFrame, categories: Sequence[str], i: int) -> DataFrame:
    """``rows`` with ``features``: the words, and the probabilities of the ``i`` categories before."""
    return VectorAssembler(inputCols=["has", *categories[:i]], outputCol="features").transform(rows)


def _with_probability(rows: DataFrame, model: LogisticRegressionModel | None, categories: Sequence[str], i: int) -> DataFrame:
    if model is None:
        return rows.withColumn(categories[i], F.lit(0.0))
    return model.transform(_inputs(rows, categories, i)).withColumn(
        categories[i], vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def telling_words(rows: DataFrame, labels: Sequence[str], least_documents: int, most_words: int) -> list[str]:
    """Words whose presence differs most from chance between the classes of any label (chi-squared, smoothed)."""
    total = rows.agg(F.count("*"), *[F.sum(x) for x in labels]).first()
    n = F.col("n")
    tests = []
    for label, positive in zip(labels, total[1:]):
        expected = n * ((positive or 0) + 1) / (total[0] + 2)
        tests.append(F.pow(F.col(label) - expected, 2) / (expected + 1))  # 1 more, so that rare words don't win by chance
    counts = rows.select(F.explode("words").alias("word"), *labels).groupBy("word").agg(
        F.count("*").alias("n"), *[F.sum(x).alias(x) for x in labels]).filter(n >= least_documents)
    best = counts.select("word", F.greatest(*tests, F.lit(0)).alias("score")).orderBy(F.desc("score"), "word").limit(most_words)
    return [r.word for r in best.collect()] or [""]


def fit_chain(labelled: DataFrame, categories: Sequence[str] = CATEGORIES,
              folds: int = 3, least_documents: int = 5, most_words: int = 1000) -> ToxicityChain:
    """Fit the chain on ``labelled``: columns id and text, and is_<category> (0 or 1) for each category.

    All rows are used, so pass a bounded number. The vocabulary has the ``most_words`` most
    telling words found in ``least_documents`` texts or more. Both classes of a category
    weigh the same, and rows with a null label are left out. Without any row the chain finds
    nothing toxic.
    """
    labels = [f"is_{c}" for c in categories]
    rows = labelled.dropna(subset=labels).select(_words(F.col("text")).alias("words"), F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(folds)).alias("fold"),
                         *[F.col(x).cast("double").alias(x) for x in labels]).persist()
    vocabulary = CountVectorizerModel.from_vocabulary(telling_words(rows, labels, least_documents, most_words), "words", "has")
    vocabulary.setBinary(True)
    shares = rows.agg(*[F.avg(x) for x in labels]).first()
    weigh = [F.when(F.col(x) == 1, 0.5 / max(p or 0, 1e-6)).otherwise(0.5 / max(1 - (p or 0), 1e-6)).alias(f"weight_{x}")
             for x, p in zip(labels, shares)]
    held = rows
    # The rows are few, and a fit passes over them hundreds of times: in one partition each pass is one task.
    rows = vocabulary.transform(rows).select("fold", "has", *labels, *weigh).coalesce(1).persist()
    models = []

    def fitted(learner: LogisticRegression, part: DataFrame, i: int) -> LogisticRegressionModel | None:
        return None if part.isEmpty() else learner.fit(_inputs(part, categories, i))

    for i, label in enumerate(labels):
        learner = LogisticRegression(featuresCol="features", labelCol=label, weightCol=f"weight_{label}",
                                     regParam=1e-3, elasticNetParam=0.9, maxIter=50)
        models.append(fitted(learner, rows, i))
        if i + 1 < len(labels):
            parts = []
            for fold in range(folds):
                model = fitted(learner, rows.filter(F.col("fold") != fold), i)
                parts.append(_with_probability(rows.filter(F.col("fold") == fold), model, categories, i))
            rows = reduce(DataFrame.unionByName, parts).coalesce(1).persist()
    held.unpersist()
    return ToxicityChain(vocabulary, models, categories)


def labelled_documents(documents: DataFrame, labels: DataFrame, most_rows: int = 50_000) -> DataFrame:
    """Texts of at most ``most_rows`` labelled documents; the labels' size is bounded, so they are broadcast."""
    some = labels.select("doc_id", "quality", "toxic").dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).select(
        F.col("doc_id").alias("id"), (1 - F.col("quality")).alias("is_low_quality"), F.col("toxic").alias("is_toxic"))
    return documents.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(some), "id")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the probability of each category, and whether it is rejected as toxic."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    chain = fit_chain(labelled_documents(documents, read(spark, folder, "labels").select("doc_id", "quality", "toxic")))
    return chain.score(documents).select("row.doc_id", *CATEGORIES, (F.col("toxic") >= REJECTED_FROM).alias("rejected"))
