"""SentencePiece encoding over a shared trie of words, and decoding.

The distinct marked words of a batch are sorted, which lists the nodes of their trie depth
first.  The forward pass over a word starts where it leaves the word before, so a common
beginning is scored once for all words that share it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from tracelake.llm.prefix_bpe import PrefixEncoder

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Words and borders of pieces kept between batches: about 60 MB each in a Python worker.
MAX_KNOWN, MAX_BORDERS = 250_000, 350_000
#: Characters whose words are looked up together.
GROUP = 2 << 20


def _last_merge(piece: str, costs: dict[str, float]) -> tuple[str, str] | None:
    """The two parts that the cheapest merges leave last, if they do build the whole piece."""
    parts = list(piece)
    while len(parts) > 2:
        cost, at = min((costs.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if cost == float("inf"):
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def _pieces(model: SentencePieceProcessor) -> tuple[dict[str, int], dict[int, int]]:
    """Ids of the plain pieces, and of the pieces that stand for single bytes."""
    size = range(model.get_piece_size())
    single = {int(model.id_to_piece(i)[1:-1], 16): i for i in size if model.is_byte(i)}
    plain = (i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))
    return {model.id_to_piece(i): i for i in plain}, single


class PieceDecoder:
    """Spells out token ids of a model of the ``sentencepiece`` library."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids, single = _pieces(processor)
        self._spelt = [b""] * processor.get_piece_size()
        for piece, i in ids.items():
            self._spelt[i] = piece.replace(MARK, " ").encode()
        for value, i in single.items():
            self._spelt[i] = bytes([value])

    def decode(self, ids: np.ndarray) -> str:
        """The text that token ids stand for; control tokens have none."""
        data = b"".join(map(self._spelt.__getitem__, ids.tolist()))
        return data.removeprefix(b" ").decode("utf-8", "replace")


class PieceEncoder:
    """Encodes with a BPE model of the ``sentencepiece`` library."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        ids, self._bytes = _pieces(self._model)
        costs = {p: -self._model.get_score(i) for p, i in ids.items()}
        parts = {p: found for p in costs if len(p) > 1 and (found := _last_merge(p, costs))}
        self._encoder = PrefixEncoder(parts, costs, lambda a, b: costs.get(a + b), MAX_BORDERS)
        self._codes = {p: array("i", [i]).tobytes() for p, i in ids.items()}
        self._known: dict[str, bytes] = {}

    def _code(self, piece: str) -> bytes:
        """Token ids of one piece; a character outside the vocabulary is spelt in bytes."""
        code = self._codes.get(piece)
        if code is None:
            code = self._codes[piece] = array("i", [self._bytes[b] for b in piece.encode("utf-8", "surrogatepass")]).tobytes()
        return code

    def _learn(self, words: set[str]) -> None:
        last, counts, before = [""], [0], ""
        for word in sorted(words):
            marked = MARK + word
            same = len(commonprefix((marked, before)))
            del last[same + 1 :], counts[same + 1 :]
            self._encoder.extend(marked, last, counts)
            before = marked
            codes, at = [], len(marked)
            while at:
                codes.append(self._code(last[at]))
                at -= len(last[at])
            self._known[word] = b"".join(reversed(codes))

    def _words(self, text: str) -> list[str]:
        """The words of a text, each without the mark that it begins with."""
        marked = self._model.normalize(text)
        words = marked[1:].split(MARK)
        return words if all(words) else [w[1:] for w in _WORD.findall(marked)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as 32-bit numbers."""
        at = 0
        while at < len(texts):
            group, size = [], 0
            while at < len(texts) and (not group or size + len(texts[at]) <= GROUP):
                group.append(self._words(texts[at]) if texts[at] else [])
                size += len(texts[at])
                at += 1
            if len(self._known) > MAX_KNOWN:
                self._known.clear()
            self._learn(set().union(*group).difference(self._known))
            for words in group:
                yield b"".join(map(self._known.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def _decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(model)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, token_ids, round_trip`` of every row of ``docs`` (``doc_id, text``).

    A NULL or empty text has no tokens.  ``round_trip`` tells whether the tokens decode to the same
    text; they are decoded where they are made, so a task needs one Python worker.
    """
    model = _read(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            found = list(_encoder(model).encode(texts))
            same = [_decoder(model).decode(np.frombuffer(f, np.int32)) == t for f, t in zip(found, texts)]
            ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids, "round_trip": pa.array(same, pa.bool_())})

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, token_ids array<int>, round_trip boolean")


def decode_tokens(tokens: DataFrame, model_file: str) -> DataFrame:
    """``tokens`` (with ``token_ids``) and the ``text`` that each row's tokens stand for; NULL ids give NULL."""
    model = _read(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoder = _decoder(model)
            texts = [decoder.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else None for ids in batch["token_ids"]]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    rows = tokens.drop("text")
    return rows.mapInArrow(run, StructType([*rows.schema, StructField("text", StringType())]))
