"""Front-coded runs of sorted suffixes, and their merge (Bingmann, Sanders and Schimek, 2020).

A run stores each suffix as the number of bytes that it shares with the one before and
the rest.  The merge keeps, for every suffix in play, how much it shares with the last one put
out.  Of two suffixes the one that shares more comes first, so bytes are compared only
behind a common beginning that both are known to have.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Suffix(NamedTuple):
    """``text`` runs from the anchor on, ``left`` holds the bytes before it; ``start`` is where ``left`` begins.

    ``twin`` tells apart documents that share a doc_id.
    """

    text: bytes
    left: bytes
    doc_id: int
    twin: int
    start: int


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common beginning of two texts that agree in the first ``known`` bytes."""
    n = min(len(a), len(b))
    apart = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (apart.bit_length() + 7) // 8


def write_run(suffixes: list[Suffix]) -> dict[str, bytes]:
    """Columns of one run; sorts ``suffixes``."""
    suffixes.sort()
    same = [0, *(shared(a.text, b.text) for a, b in zip(suffixes, suffixes[1:]))]
    sizes = [(k, len(s.text) - k, len(s.left)) for k, s in zip(same, suffixes)]
    return {
        "sizes": np.array(sizes, "<u4").tobytes(),
        "places": np.array([(s.doc_id, s.twin, s.start) for s in suffixes], "<i8").tobytes(),
        "rests": b"".join(s.text[k:] for k, s in zip(same, suffixes)),
        "lefts": b"".join(s.left for s in suffixes),
    }


def read_run(run: dict[str, bytes]) -> Iterator[tuple[int, Suffix]]:
    """Each suffix with the length that it shares with the one before."""
    places = np.frombuffer(run["places"], "<i8").reshape(-1, 3).tolist()
    text, rest_at, left_at = b"", 0, 0
    for (same, rest, left), place in zip(np.frombuffer(run["sizes"], "<u4").reshape(-1, 3).tolist(), places):
        text = text[:same] + run["rests"][rest_at : rest_at + rest]
        yield same, Suffix(text, run["lefts"][left_at : left_at + left], *place)
        rest_at += rest
        left_at += left


def merge_runs(runs: list[dict[str, bytes]]) -> Iterator[tuple[int, Suffix]]:
    """All suffixes in order, each with the length that it shares with the one before, by a loser tree."""
    sources = [read_run(r) for r in runs]
    width = 1 << max(0, (len(sources) - 1).bit_length())
    # A player is [length shared with the last suffix put out, suffix, source]; None has run dry.
    players = [next(s, None) for s in sources] + [None] * (width - len(sources))
    current = [None if p is None else (0, p[1], i) for i, p in enumerate(players)]
    losers: list = [None] * width

    def play(a, b):
        """Winner and loser; the loser then knows what it shares with the winner."""
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        same = shared(a[1].text, b[1].text, a[0])
        if a[1].text[same:] <= b[1].text[same:]:
            return a, (same, b[1], b[2])
        return b, (same, a[1], a[2])

    def build(node: int):
        if node >= width:
            return current[node - width]
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while winner is not None:
        yield winner[0], winner[1]
        source = winner[2]
        following = next(sources[source], None)
        winner = None if following is None else (following[0], following[1], source)
        node = (width + source) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
