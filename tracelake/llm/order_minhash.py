"""Fingerprints of texts that tell the order of their parts: Order MinHash (Marcais et al., 2019).

A text's set holds its strings of K letters, each with the number of its occurrence.  Every draw
picks the PICKED smallest of them by a hash of its own, puts them back in text order and hashes
them together.  The share of equal draws of two texts falls as their edit distance grows, also
when the same letters only change places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tracelake.llm.words import BASE, mixed

#: Letters in a string, draws in a fingerprint, and strings picked in each draw.
K, DRAWS, PICKED = 8, 64, 2
#: Strings that are hashed for all draws at once, so the work arrays stay in cache.
BLOCK = 1024

_draw = np.random.default_rng(11)
_FLIP = _draw.integers(1 << 32, size=(DRAWS, 1), dtype=np.uint32)
_ODD = (_draw.integers(1 << 31, size=(DRAWS, 1), dtype=np.uint32) << 1) | np.uint32(1)
_ROWS = np.arange(DRAWS)
_LAST = np.uint32(0xFFFFFFFF)


def numbered_strings(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of every string of K letters, in which repeats differ by their number.

    A shorter text is one string.
    """
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    width = min(K, len(letters))
    n = len(letters) - width + 1
    total = np.full(n, np.uint64(width), np.uint64)
    for i in range(width):
        total = total * BASE + letters[i : i + n]
    # The place takes the low bits of the hash: one sort brings repeats together, in text order.
    bits = np.uint64(n.bit_length())
    keys = np.sort((mixed(total) >> bits << bits) | np.arange(n, dtype=np.uint64))
    names = keys >> bits
    first = np.concatenate(([True], names[1:] != names[:-1]))
    index = np.arange(n)
    number = index - np.maximum.accumulate(np.where(first, index, 0))
    return (keys - (names << bits)).astype(np.int64), mixed(names + number.astype(np.uint64) * BASE)


def fingerprint(text: str) -> bytes:
    """DRAWS values of 16 bits; all zero for an empty text."""
    if not text:
        return bytes(2 * DRAWS)
    places, hashes = numbered_strings(text)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    values = np.full((DRAWS, PICKED), _LAST)
    picked = np.full((DRAWS, PICKED), -1)
    for at in range(0, len(short), BLOCK):
        drawn = (short[at : at + BLOCK] ^ _FLIP) * _ODD
        for _ in range(min(PICKED, drawn.shape[1])):
            best = drawn.argmin(axis=1)
            lowest = drawn[_ROWS, best]
            drawn[_ROWS, best] = _LAST
            # It takes the place of the largest one held so far, if it is smaller.
            worst = values.argmax(axis=1)
            better = (lowest < values[_ROWS, worst]) | (picked[_ROWS, worst] < 0)
            values[_ROWS[better], worst[better]] = lowest[better]
            picked[_ROWS[better], worst[better]] = at + best[better]
    where = np.where(picked < 0, -1, places[picked])
    ordered = np.take_along_axis(picked, where.argsort(axis=1), axis=1)
    parts = np.where(ordered < 0, np.uint64(0), hashes[ordered])
    total = np.zeros(DRAWS, np.uint64)
    for i in range(PICKED):
        total = mixed(total * BASE + parts[:, i])
    return (total >> np.uint64(48)).astype("<u2").tobytes()


def add_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column named in ``columns`` by its fingerprint, under the name given for it.

    All other columns stay.  A NULL text counts as empty.  Equal texts get equal fingerprints.
    """
    others = [f for f in rows.schema.fields if f.name not in columns]
    schema = StructType(others + [StructField(new, BinaryType()) for new in columns.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A text often stands in several columns or rows close together.
            known: dict[str, bytes] = {}
            made = []
            for column in columns:
                prints = []
                for text in batch[column]:
                    text = text.as_py() or ""
                    if text not in known:
                        known[text] = fingerprint(text)
                    prints.append(known[text])
                made.append(pa.array(prints, pa.binary()))
            yield pa.RecordBatch.from_arrays([batch[f.name] for f in others] + made, schema.names)

    return rows.mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """Share of equal draws in the fingerprint columns ``a`` and ``b``: 1 for equal texts, near 0 for unrelated ones."""
    at = F.sequence(F.lit(0), F.lit(DRAWS - 1))
    draw = lambda column, i: F.substr(column, 2 * i + 1, F.lit(2))
    return F.size(F.filter(at, lambda i: draw(F.col(a), i) == draw(F.col(b), i))) / DRAWS
