"""Byte-pair encoding of every prefix of a word in one pass.

Two tokens may stand side by side in an encoding exactly when no merge crosses the border
between them before both are complete.  Of all tokens that end at a position, one alone
may follow the last token of the prefix before it, so the encoding of each prefix follows
from those of shorter ones and never changes when the word goes on.
"""

from __future__ import annotations

import json
from collections.abc import Callable

#: Pairs of tokens whose border is remembered.
MAX_BORDERS = 1_000_000


class PrefixEncoder:
    """``ranks`` numbers the merges in their order; ``merge`` names the merge of two pieces, if any."""

    def __init__(
        self, parts: dict[str, tuple[str, str]], ranks: dict[str, int], merge: Callable[[str, str], int | None], max_borders: int = MAX_BORDERS
    ):
        self._merge, self._max_borders = merge, max_borders
        self._left: dict[str, list[tuple[str, float]]] = {}
        self._right: dict[str, list[tuple[str, float]]] = {}
        self._parts, self._ranks = parts, ranks
        self._tails = {p[i:] for p in parts for i in range(len(p))}
        self._borders: dict[tuple[str, str], bool] = {}

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """Pieces that touch the given side while ``piece`` is built, each with the merge that ends it."""
        held = (self._left, self._right)[side]
        found = held.get(piece)
        if found is None:
            found, inner, until = [], piece, float("inf")
            while True:
                found.append((inner, until))
                if inner not in self._parts:
                    break
                until, inner = self._ranks[inner], self._parts[inner][side]
            held[piece] = found
        return found

    def _may_follow(self, a: str, b: str) -> bool:
        known = True
        for x, x_until in self._edge(a, 1):
            for y, y_until in self._edge(b, 0):
                rank = self._merge(x, y)
                # Of equal merges the left one goes first.
                if rank is not None and rank < x_until and rank <= y_until:
                    known = False
        if len(self._borders) > self._max_borders:
            self._borders.clear()
        self._borders[a, b] = known
        return known

    def extend(self, word: str, last: list[str], counts: list[int]) -> None:
        """Go on from the prefix of ``word`` that ``last`` and ``counts`` cover to all of it.

        ``last[i]`` is the last token of the prefix of length i and ``counts[i]`` its number
        of tokens; both start as ``[""]`` and ``[0]``.
        """
        parts, tails, borders = self._parts, self._tails, self._borders
        for end in range(len(last), len(word) + 1):
            piece = word[end - 1]
            begin = end - 1
            while True:
                if begin == end - 1 or piece in parts:
                    if begin == 0:
                        break
                    before = last[begin]
                    fits = borders.get((before, piece))
                    if fits or fits is None and self._may_follow(before, piece):
                        break
                begin -= 1
                piece = word[begin:end]
                if begin < 0 or piece not in tails:
                    raise ValueError(f"no token ends {word[:end]!r}")
            last.append(piece)
            counts.append(counts[begin] + 1)


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others follow from code point 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def byte_level_encoder(vocabulary: str) -> PrefixEncoder:
    """An encoder over bytes (as Latin-1 characters) from the text of a ``tokenizers`` BPE file."""
    back = {c: chr(b) for b, c in byte_characters().items()}
    merges = json.loads(vocabulary)["model"]["merges"]
    pairs = [tuple("".join(back[c] for c in part) for part in (m if isinstance(m, list) else m.split(" "))) for m in merges]
    ranks = {pair: i for i, pair in enumerate(pairs)}
    return PrefixEncoder({a + b: (a, b) for a, b in pairs}, {a + b: i for i, (a, b) in enumerate(pairs)}, lambda a, b: ranks.get((a, b)))
