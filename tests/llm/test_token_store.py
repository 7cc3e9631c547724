"""The token store against the tokenizers library on whole texts, odd ones made up for the test."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from souk.llm.texts import read, tokenizer_file
from souk.llm.token_store import WordIds, read_tokens, stored_tokens_job, write_tokens

FILE = tokenizer_file("word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(FILE)
LIBRARY.encode_special_tokens = True
WORDS = WordIds(FILE)


def ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text(alphabet="abS é́ß.,!?'’\n\t\r\u0085 Σσ12½<|>endoftx", max_size=60))
def test_same_ids_as_the_library(text):
    assert np.frombuffer(WORDS.encode([text])[0], "<u4").tolist() == ids(text)


def test_round_trip(spark, tmp_path):
    rows = [(5, "It's five."), (1, None), (3, ""), (9, "word " * 30000), (None, "no id"), (5, "again"), (5, "again"), (7, "<|endoftext|>")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, part string").repartition(4)
    write_tokens(docs, f"{tmp_path}/a", FILE)
    got = sorted(read_tokens(spark, f"{tmp_path}/a").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 3, 5, 5, 5, 7, 9]
    assert [r.start for r in got] == np.cumsum([0] + [len(r.token_ids) // 4 for r in got])[:-1].tolist()
    found = [(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist()) for r in got]
    assert sorted(map(str, found)) == sorted(str((d, ids(t) + [1])) for d, t in rows)
    some = read_tokens(spark, f"{tmp_path}/a", ids=[7, 8]).collect()
    assert [tuple(r) for r in some] == [tuple(r) for r in got if r.doc_id == 7]
    write_tokens(docs.limit(0), f"{tmp_path}/b", FILE)
    assert read_tokens(spark, f"{tmp_path}/b").count() == 0


def test_whole_table(spark):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    folder, start = os.path.join(root, "sf0.001"), 0
    got = {r.doc_id: r for r in stored_tokens_job(spark, folder).collect()}
    for row in read(spark, folder, "documents").orderBy("doc_id").collect():
        want = np.array(ids(row.text) + [1], "<u4")
        assert tuple(got[row.doc_id]) == (row.doc_id, start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
