"""Prepare the document corpus for training, stage by stage.

    python corpus_pipeline.py FOLDER OUTPUT

reads the tables documents, labels and benchmark in FOLDER, runs STAGES and writes the
tokenized documents to OUTPUT. Each stage reads what the one before it has written, so a
lost executor costs the current stage's tasks only.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import decontamination, repeated_text, sentencepiece_codec, simhash, toxicity
from souk.llm.texts import read, tokenizer_file, unused
from souk.session import build_session, shared_dir

PASSAGE_BYTES = 256  # about 45 words of prose


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic; it learns from the labelled ones.

    Without labels all documents stay. A null text is judged like an empty one.
    """
    labelled = toxicity.labelled_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))
    scored = toxicity.fit_chain(labelled).score(docs)
    return scored.filter(F.col("toxic") < toxicity.REJECTED_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    Rows that share this id are told apart by a hash of their text, and repeats go. Of a
    group without any id, the text with the smallest hash stays.
    """
    text_hash, keep_id, keep_hash = unused(docs, "text_hash", "keep_id", "keep_hash")
    hashed = F.xxhash64(F.coalesce("text", F.lit("")))
    # Near duplicates are sought among (id, hash) pairs, which order by id first, nulls last.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), hashed.alias("hash"))
    groups = simhash.near_duplicate_groups(docs.select(key.alias("doc_id"), "text"))
    kept = groups.select("component_id.*").distinct().select(F.col("id").alias(keep_id), F.col("hash").alias(keep_hash))
    rows = docs.withColumn(text_hash, hashed)
    return rows.join(kept, rows["doc_id"].eqNullSafe(kept[keep_id]) & (rows[text_hash] == kept[keep_hash])) \
               .dropDuplicates([keep_id, keep_hash]).select(*docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of PASSAGE_BYTES or more that occur elsewhere too; null texts become empty."""
    text = F.col(unused(docs, "kept")[0]).cast("string")
    found = repeated_text.without_repeats(docs, length=PASSAGE_BYTES, whole_characters=True)
    new = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return found.select(*[(new[c] if c in new else F.col(c)).alias(c) for c in docs.columns])


def reject_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of whose words benchmark phrases cover less than a twentieth; those without words, null texts too, stay."""
    found = decontamination.benchmark_hits(docs, read(spark, folder, "benchmark"))
    return found.filter(~decontamination.contaminated()).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, token_ids and the decoded text of every document; a null text is encoded like an empty one."""
    return sentencepiece_codec.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("decontamination", reject_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to table documents; each stage's result is a table in the shared folder."""
    path = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4()}"
    docs = read(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus"), sys.argv[1]).write.parquet(sys.argv[2])
