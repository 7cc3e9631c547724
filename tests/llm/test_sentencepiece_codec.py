"""Encoding against the sentencepiece library itself, on odd texts made up for the test."""

import hashlib
import os
from array import array

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from souk.llm.sentencepiece_codec import MergeEncoder, encoded_digests, encoded_digests_job
from souk.llm.texts import tokenizer_file

MODEL = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
ENCODER = MergeEncoder(MODEL)
ODD = ["", " ", "    ", "a", "<s> </s> <unk> <0x0A>", "x²y m². ½", "snake_case_(name)_{2}", "▁a▁▁b",
       "é é \U0001f600‍", "a" * 3000, "\n\n\t tab\x00nul", "한국어 中文 العربية हिन्दी ไทย", "  two  spaces  "]


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text(alphabet="ab eé_².,(){}\n▁ '\"$12the", max_size=60))
def test_same_ids_as_the_library(text):
    assert array("I", ENCODER.encode(text)).tolist() == MODEL.encode(text)
    ENCODER.check_fresh()


def test_digests_with_nulls_and_repeats(spark):
    rows = [(i, t, i) for i, t in enumerate(ODD)] + [(3, "a", 0), (None, "a", 1), (99, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    got = encoded_digests(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    want = []
    for doc, text, _ in rows:
        ids = MODEL.encode(text or "", add_bos=True, add_eos=True)
        want.append((doc, len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest(),
                     hashlib.sha256(MODEL.decode(ids).encode()).hexdigest()))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert encoded_digests(docs.limit(0), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_whole_table(spark):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    for row in encoded_digests_job(spark, folder).collect():
        ids = MODEL.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
