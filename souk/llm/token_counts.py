"""Count the tokens of whole documents under a unigram model, with a trie shared by all words.

A word's best segmentation is the one whose pieces have the greatest sum of scores. Its
forward scores depend on nothing but the letters so far, so distinct words are inserted
in a trie and each prefix is scored once for all words that start with it. The node at
which a word ends has its number of tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from souk.llm.sentencepiece_codec import SPACE, word_pattern
from souk.llm.texts import map_texts, read, tokenizer_file

#: Nodes and words that a task keeps; either store starts anew once it is full.
KEPT_NODES = 500_000
KEPT_WORDS = 700_000


class TokenTrie(dict):
    """Number of tokens by word, filled on demand from the trie.

    A node is [children, best score, tokens] of the prefix that leads to it. A character
    in no piece of its own is scored below all pieces and takes one token for each byte.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=0)
        self.unknown = min(scores.values(), default=0) - 10
        self.words = word_pattern(list(scores)).findall
        self._plant()

    def _plant(self) -> None:
        self.root: list = [{}, 0.0, 0]
        self.nodes = 1

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        if self.nodes >= KEPT_NODES:
            self._plant()
        path = [self.root]
        for end, letter in enumerate(word, 1):
            node = path[-1][0].get(letter)
            if node is None:
                node = path[-1][0][letter] = self._scored(word, end, path)
                self.nodes += 1
            path.append(node)
        self[word] = path[-1][2]
        return path[-1][2]

    def _scored(self, word: str, end: int, path: list) -> list:
        """The node of ``word[:end]``; ``path`` has those of all shorter prefixes."""
        best, tokens = None, 0
        for start in range(max(0, end - self.longest), end):
            score = self.scores.get(word[start:end])
            if score is not None and (best is None or path[start][1] + score > best):
                best, tokens = path[start][1] + score, path[start][2] + 1
        if word[end - 1] not in self.scores and (best is None or path[-1][1] + self.unknown > best):
            best, tokens = path[-1][1] + self.unknown, path[-1][2] + len(word[end - 1].encode())
        return [{}, best, tokens]

    def count(self, text: str) -> tuple[int, int]:
        """(words, tokens) of ``text``; pieces never lie across words."""
        words = self.words(" " + text.replace(SPACE, " ")) if text else []
        return len(words), sum(map(self.__getitem__, words))


def piece_scores(model_file: str) -> dict[str, float]:
    """Scores of the ordinary pieces of a sentencepiece vocabulary, with spaces as spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i).replace(SPACE, " "): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


_tries: dict[str, TokenTrie] = {}  # one per Python worker, shared by its tasks


def count_tokens(documents: DataFrame, model_file: str, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Columns ``keep``, ``n_words`` and ``n_tokens`` for each row of ``documents``.

    Scores are those in the vocabulary file, whatever kind of model it was made for. A
    null or empty text has no tokens. Rows are independent, so repeated rows repeat.
    """
    def worker():
        if model_file not in _tries:
            _tries[model_file] = TokenTrie(piece_scores(model_file))
        count = _tries[model_file].count

        def run(texts):
            return [pa.array(x, pa.int64()) for x in zip(*map(count, texts))]

        return run

    return map_texts(documents, keep, text, "n_words long, n_tokens long", worker)


def token_counts_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document with the 32k vocabulary."""
    return count_tokens(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))
