"""Words of a text and their 64-bit hashes, for whole batches of texts at once.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_GAP = re.compile(rb"[ \t-\r]")
#: Texts are hashed in pieces of about this many bytes, so the work arrays stay in cache.
CHUNK = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    out = []
    for base in (BASE, BASE_INVERSE):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def _hashed(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every word of ``data``."""
    b = np.frombuffer(data, np.uint8)
    gap = np.concatenate(([True], _SPACE[b], [True]))
    edge = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edge[::2], edge[1::2]
    up, down = _powers(1 << max(18, (len(b) - 1).bit_length()))
    total = np.zeros(len(b) + 1, np.uint64)
    np.cumsum((b.astype(np.uint64) + np.uint64(1)) * up[: len(b)], out=total[1:])
    return starts, mixed((total[ends] - total[starts]) * down[starts])


def _pieces(text: bytes) -> Iterator[bytes]:
    """``text`` cut at white space into pieces of about CHUNK bytes; a longer word stays whole."""
    at = 0
    while len(text) - at > CHUNK and (gap := _GAP.search(text, at + CHUNK)):
        yield text[at : gap.start()]
        at = gap.start()
    yield text[at:]


def word_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; an empty array for a text without words."""
    held: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        if held:
            starts, hashes = _hashed(b" ".join(held))
            begins = np.cumsum([0, *(len(t) + 1 for t in held)])
            cuts = np.searchsorted(starts, begins)
            for i in range(len(held)):
                yield hashes[cuts[i] : cuts[i + 1]]
            held.clear()

    for text in texts:
        if len(text) > CHUNK:
            yield from flush()
            size = 0
            yield np.concatenate([_hashed(piece)[1] for piece in _pieces(text)])
            continue
        if size + len(text) > CHUNK:
            yield from flush()
            size = 0
        held.append(text)
        size += len(text) + 1
    yield from flush()
