"""Token counts, SentencePiece codes and packing against the tokenizer libraries."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tracelake.llm import packing, sentence_pieces, token_counts

BYTE_BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, piece string, steps int"
PARTS = ["a", "b", " ", "  ", "\n", "\t", "'", "s", "re", "'ll", "1", "é", "!", "the", "<|endoftext|>", "　", "\x85", "日本"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    odd = [None, "", " ", "it's we'll they're 've", "x!!<|endoftext|>!!", "ab" * 20_000, " " * 300 + "x", "-" * 500]
    return odd + ["".join(draw.choices(PARTS, k=30)) for _ in range(150)]


def _ids(text):
    return Tokenizer.from_file(BYTE_BPE).encode(text or "", add_special_tokens=False).ids


def test_every_prefix_has_its_count(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    for r in token_counts.count_tokens(docs, BYTE_BPE, budget=12).collect():
        text = texts[r.doc_id] or ""
        ends = range(len(text) + 1) if len(text) < 600 else [len(text)]
        counts = [len(tokenizer.encode(text[:i], add_special_tokens=False).ids) for i in ends]
        assert [token_counts.token_count(r.steps[:i]) for i in ends] == counts
        assert (r.n_tokens, r.n_bytes) == (counts[-1], len(text.encode()))
        if len(text) < 600:
            assert r.fit_chars == max(i for i in ends if counts[i] <= 12)


def test_pieces_match_the_library_and_decode(spark, texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PIECES)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    for r in sentence_pieces.decode_tokens(sentence_pieces.encode_texts(docs, PIECES), PIECES).collect():
        text = texts[r.doc_id] or ""
        assert r.token_ids == model.encode(text)
        assert r.text == text and r.round_trip


def test_packing_places_every_token_once(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts + texts[3:6])], SCHEMA)
    rows = packing.pack_best_fit(packing.token_pieces(docs, BYTE_BPE, 64), 64).collect()
    for i, text in enumerate(texts + texts[3:6]):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist() == [*_ids(text), 0]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == 64 for r in own[1:])
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64 and len(sequences) <= 1.1 * sum(r.length for r in rows) / 64 + 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(empty, BYTE_BPE, 5).count() == 0
    assert sentence_pieces.decode_tokens(sentence_pieces.encode_texts(empty, PIECES), PIECES).count() == 0
    assert packing.pack_best_fit(packing.token_pieces(empty, BYTE_BPE, 64), 64).count() == 0
