"""SentencePiece encoding and decoding of whole documents for merge-type (BPE) vocabularies.

A text is cut into words at places that no piece of the vocabulary spans, so each
distinct word is merged once and its ids are reused. Merging keeps an agenda of adjacent
symbol pairs ordered by piece score: the best pair is joined, its new neighbours enter
the agenda, and pairs whose symbols have changed are skipped. The sentencepiece library
checks the ids of every new word, batch by batch, and decodes the ids of each document.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Sequence

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.texts import map_texts, read, tokenizer_file

SPACE = "▁"  # how the library writes a space

#: Words whose ids a task keeps; the store starts anew once it is full.
KEPT_WORDS = 300_000
LONGEST_KEPT = 48


def word_pattern(pieces: Sequence[str]) -> re.Pattern[str]:
    """A pattern that cuts text into words such that no piece lies across a cut.

    Words are runs of letters and digits or runs of other characters, with the spaces
    before them. Characters that pieces mix with the other kind are counted as other.
    A vocabulary that still has pieces across cuts is cut before spaces only.
    """
    other = "_"
    for _ in range(3):
        kind = re.escape(other)
        pattern = re.compile(f" *[^\\W{kind}]+| *(?:[^\\w ]|[{kind}])+| +")
        across = [p for p in pieces if pattern.findall(p) != [p]]
        if not across:
            return pattern
        other += "".join({c for p in across for c in p if not c.isalpha() and re.match(r"\w", c)} - set(other))
    return re.compile(" *[^ ]+| +")


class MergeEncoder(dict):
    """Packed token ids (native unsigned 32-bit) by word, filled on demand."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        normal = {model.id_to_piece(i).replace(SPACE, " "): i
                  for i in range(model.get_piece_size()) if not special(i)}
        self.model = model
        self.pieces = {p: (-model.get_score(i), i) for p, i in normal.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.words = word_pattern(list(normal)).findall
        self.fresh: list[tuple[str, bytes]] = []
        # A character that no piece holds keeps words apart when the library checks many at once.
        self.apart = next(c for c in "\n\x00\x01" if not any(c in p for p in normal))

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.merged(word)).tobytes()
        self.fresh.append((word, ids))
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def merged(self, word: str) -> list[int]:
        """Ids of one word by repeatedly joining the adjacent pair with the best score."""
        pieces = self.pieces
        symbols: list[str] = list(word)
        n = len(symbols)
        right, left = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            if found := pieces.get(word[i:i + 2]):
                agenda.append((found[0], i, word[i:i + 2]))
        heapq.heapify(agenda)
        while agenda:
            _, i, joined = heapq.heappop(agenda)
            j = right[i]
            if not symbols[i] or j >= n or symbols[i] + symbols[j] != joined:
                continue  # one of the two has changed since
            symbols[i], symbols[j] = joined, ""
            right[i] = after = right[j]
            if after < n:
                left[after] = i
                pair = joined + symbols[after]
                if found := pieces.get(pair):
                    heapq.heappush(agenda, (found[0], i, pair))
            before = left[i]
            if before >= 0:
                pair = symbols[before] + joined
                if found := pieces.get(pair):
                    heapq.heappush(agenda, (found[0], before, pair))
        ids = []
        for symbol in filter(None, symbols):
            if found := pieces.get(symbol):
                ids.append(found[1])
            else:
                ids.extend(self.bytes[b] for b in symbol.encode())
        return ids

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text, without begin and end ids."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.words(" " + text.replace(SPACE, " "))))

    def check_fresh(self) -> None:
        """Compare the ids of every word merged since the last call with the library's own."""
        if not self.fresh:
            return
        words, ids = zip(*self.fresh)
        begin, apart = (array("I", self.merged(c)).tobytes() for c in (" ", self.apart))
        theirs = self.model.encode(self.apart + self.apart.join(words))  # it puts a space before a text
        if begin + apart + apart.join(ids) != array("I", theirs).tobytes():
            raise ValueError("this vocabulary's merges differ from the library's")
        self.fresh.clear()
        if len(self) > KEPT_WORDS:
            self.clear()


_encoders: dict[str, MergeEncoder] = {}  # one per Python worker, shared by its tasks


def _encoder(model_file: str) -> MergeEncoder:
    if model_file not in _encoders:
        _encoders[model_file] = MergeEncoder(sentencepiece.SentencePieceProcessor(model_file=model_file))
    return _encoders[model_file]


def encode_documents(documents: DataFrame, model_file: str, keep: Sequence[str] = ("doc_id",),
                     text: str = "text") -> DataFrame:
    """Columns ``keep``, then ``token_ids`` and ``decoded`` for each row of ``documents``.

    ``token_ids`` (binary) holds the ids of the whole text as little-endian unsigned 32-bit
    integers, with the begin and end ids; ``decoded`` is the library's decoding of them.
    A null text counts as empty and gives the begin and end ids alone. Rows are
    independent of each other, so repeated rows give repeated results.
    """
    def worker():
        encoder = _encoder(model_file)
        begin, end = (array("I", [i]).tobytes() for i in (encoder.model.bos_id(), encoder.model.eos_id()))

        def run(texts: Sequence[str]) -> list[pa.Array]:
            packed = [begin + encoder.encode(t) + end for t in texts]
            encoder.check_fresh()
            decoded = [encoder.model.decode(array("I", p).tolist()) for p in packed]
            return [pa.array(packed, pa.binary()), pa.array(decoded, pa.string())]

        return run

    return map_texts(documents, keep, text, "token_ids binary, decoded string", worker)


def encoded_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """Per document the number of ids and digests of its ids and of the decoded text."""
    return encode_documents(documents, model_file).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encoded_digests_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``encoded_digests`` of table ``documents`` with the 32k merge vocabulary."""
    return encoded_digests(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))
