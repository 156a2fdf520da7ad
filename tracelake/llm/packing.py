"""Packing tokenised documents into sequences of a fixed length by best fit.

Pieces are range-sorted by length once.  Pieces of one length form a class, and sequences with
the same free room form a run.  Each step takes the longest class left, sweeps the runs
from the tightest room that still holds it, gives pieces to sequences by rank, and updates
the rooms.  There are no more classes than tokens in a sequence, so the sweep handles only
counts however many pieces there are; the pieces then find their places with one small join.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.prefix_bpe import byte_characters
from tracelake.llm.storage import stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts without white space next to white space; it needs no look-ahead and runs faster.
SIMPLE_PATTERN = PATTERN.replace(r"|\s+(?!\S)", "")
_WIDE_GAP = re.compile(r"\s\s")


class TokenWriter:
    """Token ids of whole texts as little-endian 32-bit numbers."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        back = {c: b for b, c in byte_characters().items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(back[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._exact, self._simple = (
            tiktoken.Encoding("vocabulary", pat_str=p, mergeable_ranks=ranks, special_tokens=special) for p in (PATTERN, SIMPLE_PATTERN)
        )

    def ids(self, text: str) -> bytes:
        encoding = self._exact if _WIDE_GAP.search(text) else self._simple
        return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=1)
def _writer(vocabulary: str) -> TokenWriter:
    return TokenWriter(vocabulary)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, token_ids`` of every document, closed by ``end_id``.

    Documents of more than ``capacity`` tokens are cut into full pieces behind a first one that
    may be shorter.  ``token_ids`` holds little-endian 32-bit ids.  A NULL text is empty: its
    document is the end token alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _writer(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple[int | None, int, int, int, bytes]] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = writer.ids(text or "") + end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "token_ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, token_ids binary")


def best_fit_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first.

    Each entry ``(length, first, end, sequence, each, offset)`` puts the pieces of that length
    with ranks ``first`` to ``end - 1`` into consecutive sequences, ``each`` to a sequence.
    """
    places = []
    runs: list[tuple[int, int, int]] = []  # free room, first sequence, sequences; sorted
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(runs, (length, -1, -1))
            if at == len(runs):
                fresh = max(1, (total - rank) // (capacity // length))
                runs.append((capacity, opened, fresh))
                opened += fresh
            room, first, sequences = runs.pop(at)
            each = min(room // length, total - rank)
            used = min(sequences, (total - rank) // each)
            places.append((length, rank, rank + used * each, first, each, capacity - room))
            rank += used * each
            if room > each * length:
                insort(runs, (room - each * length, first, used))
            if used < sequences:
                insort(runs, (room, first + used, sequences - used))
    return places


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length``; other columns stay.

    Sequences hold up to ``capacity`` tokens without gaps from offset 0.  Lengths run from 1 to
    ``capacity``.  Ties are ranked by doc_id and piece; repeated rows each get a place.
    """
    spot = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    # Range sorting reads its input twice, so the pieces are made once and stored.
    ordered = stored(pieces, "pieces").repartitionByRange("length", "doc_id", "piece").sortWithinPartitions("length", "doc_id", "piece")
    ordered = stored(ordered.withColumns({"_part": F.spark_partition_id(), "_spot": spot}), "pieces")
    # One row a class and partition; sorted by length, they are about as many as both together.
    shares = ordered.groupBy("length", "_part").agg(F.min("_spot").alias("spot"), F.count("*").alias("n")).collect()
    counts: dict[int, int] = {}
    ranks = []
    for r in sorted(shares, key=lambda r: (r["length"], r["_part"])):
        ranks.append((r["length"], r["_part"], counts.get(r["length"], 0) - r["spot"]))
        counts[r["length"]] = counts.get(r["length"], 0) + r["n"]
    spark = pieces.sparkSession
    shift = F.broadcast(spark.createDataFrame(ranks, "length long, _part int, _shift long"))
    columns = "_length long, _first long, _end long, _sequence long, _each long, _offset long"
    places = F.broadcast(spark.createDataFrame(best_fit_places(counts, capacity), columns))
    ranked = ordered.join(shift, ["length", "_part"]).withColumn("_rank", F.col("_spot") + F.col("_shift"))
    inside = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    nth = F.col("_rank") - F.col("_first")
    return ranked.join(places, inside).select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"),
    )
