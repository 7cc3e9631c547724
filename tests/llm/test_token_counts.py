"""Token counts against a search through all segmentations of a word, on made-up and test texts."""

import os
from functools import cache

import pytest

from souk.llm.texts import read, tokenizer_file
from souk.llm.token_counts import TokenTrie, count_tokens, piece_scores

MODEL = tokenizer_file("piece_bpe_32k.model")
SCORES = piece_scores(MODEL)


@cache
def best(word):
    """(score, tokens) of the best way to cut ``word``, found from its end."""
    if not word:
        return 0.0, 0
    ways = [(SCORES[word[:n]] + best(word[n:])[0], 1 + best(word[n:])[1]) for n in range(1, len(word) + 1) if word[:n] in SCORES]
    if word[0] not in SCORES:
        ways.append((min(SCORES.values()) - 10 + best(word[1:])[0], len(word[0].encode()) + best(word[1:])[1]))
    return max(ways, key=lambda w: w[0])


def test_documents_and_odd_rows(spark):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    docs = read(spark, os.path.join(root, "sf0.001"), "documents").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "a"), (-3, "a"), (None, "漢\n\x00 two  words, snake_case"), (-4, "antidisestablishment " * 5000)]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    words = TokenTrie(SCORES).words
    want = [(r.doc_id, len(found := words(" " + r.text) if r.text else []), sum(best(w)[1] for w in found)) for r in docs.collect()]
    assert sorted(map(str, map(tuple, count_tokens(docs, MODEL).collect()))) == sorted(map(str, want))
    assert count_tokens(docs.limit(0), MODEL).count() == 0


def test_prefixes_are_scored_once(monkeypatch):
    trie = TokenTrie(SCORES)
    trie.count("shared sharing")
    assert trie.nodes == 1 + len(" shared") + len("ing")
    monkeypatch.setattr("souk.llm.token_counts.KEPT_NODES", 5)
    assert trie.count("shared sharing") == trie.count("sharing shared")
