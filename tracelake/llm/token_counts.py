"""Exact token counts of every prefix of a text.

One pass stores by how much the token count changes with each further character.  Any later
question about a prefix (how many tokens has it, how much text fits a budget) is a running
sum over those steps and needs no encoding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import sub
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.prefix_bpe import PrefixEncoder, byte_level_encoder

SPECIAL = "<|endoftext|>"
#: Characters with Unicode's White_Space property.
_WS = "\t-\r \x85\xa0  -     　"
#: White space with the word behind it: no token crosses from one such unit to the next.
_UNIT = re.compile(f"[{_WS}]*[^{_WS}]+|[{_WS}]+")
#: The split of byte-level vocabularies: contractions, words, numbers, other signs, white space.
_PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WS}\p{{L}}\p{{N}}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+"
)
_LEAD = re.compile(f"[{_WS}]{{2,}}(?=[^{_WS}])")
#: Units kept between batches.
MAX_KNOWN = 1_500_000
#: Characters whose units are looked up together.
GROUP = 4 << 20


class PrefixCounter:
    """Steps of the token count for whole texts; words seen before are looked up."""

    def __init__(self, encoder: PrefixEncoder):
        self._encoder = encoder
        self._known: dict[str, bytes] = {}

    def _prefix_counts(self, pieces: Iterable[str]) -> dict[str, list[int]]:
        """Token counts of each piece's prefixes, by characters; sorted pieces share their beginnings."""
        out, last, counts, before = {}, [""], [0], ""
        for data, piece in sorted((p if p.isascii() else p.encode("utf-8", "surrogatepass").decode("latin-1"), p) for p in pieces):
            same = len(commonprefix((data, before)))
            del last[same + 1 :], counts[same + 1 :]
            self._encoder.extend(data, last, counts)
            before = data
            if len(data) == len(piece):
                out[piece] = counts.copy()
            else:
                ends = [i for i in range(1, len(data)) if not "\x80" <= data[i] < "\xc0"]
                out[piece] = [0, *(counts[i] for i in ends), counts[-1]]
        return out

    def _learn(self, units: set[str]) -> None:
        # Most units are one word of letters behind at most one space, which is one piece.
        words = {u for u in units if u.isascii() and u.removeprefix(" ").isalpha()}
        split = {u: _PIECE.findall(u) for u in units - words}
        leads = {u: m[0] for u in split if (m := _LEAD.match(u))}
        counts = self._prefix_counts(words.union(leads.values(), *split.values()))
        for word in words:
            total = counts[word]
            self._known[word] = array("b", map(sub, total[1:], total)).tobytes()
        for unit, pieces in split.items():
            total = [0]
            for piece in pieces:
                base = total[-1]
                total += [base + c for c in counts[piece][1:]]
                if piece in ("'re", "'ve", "'ll"):  # cut short, this is a sign and a letter
                    total[-2] = base + 2
            if unit in leads:  # a text that ends in white space keeps all of it together
                lead = counts[leads[unit]]
                total[1 : len(lead)] = lead[1:]
            self._known[unit] = array("b", map(sub, total[1:], total)).tobytes()

    def steps(self, texts: list[str]) -> Iterator[bytes]:
        """For each text one signed byte a character: the change of the count of tokens."""
        ends = SPECIAL[:-1]
        at = 0
        while at < len(texts):
            group, size = [], 0
            while at < len(texts) and (not group or size + len(texts[at]) <= GROUP):
                # A special token counts as one, but until its last character it is plain text.
                plain = texts[at].split(SPECIAL)
                group.append([_UNIT.findall(p + ends) for p in plain[:-1]] + [_UNIT.findall(p) for p in plain])
                size += len(texts[at])
                at += 1
            if len(self._known) > MAX_KNOWN:
                self._known.clear()
            new = {u for parts in group for units in parts for u in units} - self._known.keys()
            self._learn(new)
            for parts in group:
                found = [b"".join(map(self._known.__getitem__, units)) for units in parts]
                specials = len(parts) // 2
                out = [s for i in range(specials) for s in (found[i], bytes([(token_count(found[specials + i]) + 1 - token_count(found[i])) & 255]))]
                yield b"".join([*out, found[-1]])


def token_count(steps: bytes) -> int:
    """Tokens of the prefix that ``steps`` covers."""
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    within = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(within[-1]) + 1 if len(within) else 0


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> PrefixCounter:
    return PrefixCounter(byte_level_encoder(vocabulary))


def count_tokens(docs: DataFrame, tokenizer_file: str, budget: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, fit_chars, steps`` of every row of ``docs`` (``doc_id, text``).

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library.  ``steps`` holds
    the change of the count with each character (see ``token_count``), ``fit_chars`` the length
    of the longest prefix within ``budget`` tokens.  A NULL text counts as an empty one.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            steps = list(counter.steps(texts))
            totals = [token_count(s) for s in steps]
            fits = [len(t) if n <= budget else longest_prefix(s, budget) for t, n, s in zip(texts, totals, steps)]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": pa.array(totals, pa.int64()),
                "fit_chars": pa.array(fits, pa.int64()), "steps": pa.array(steps, pa.binary()),
            })

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, fit_chars long, steps binary")
