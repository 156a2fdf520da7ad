"""Removal of passages that also stand earlier in the corpus, by distributed suffix sorting.

Two equal passages of LENGTH bytes have the same least gram (by hash).  Runs of passages that
share their least gram form a segment, and only segments whose gram occurs in another place
can hold repeats.  Their suffixes, from the gram on, are sorted where the documents lie,
exchanged as front-coded runs and merged.  What neighbours in the merged order have in common
tells which passages are equal, and all but the earliest of each are removed.
Passages around a gram that is too common for one task are compared where the documents lie;
only the earliest of each that a task sees is then compared with those of other tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelake.llm.storage import stored
from tracelake.llm.suffix_runs import Suffix, merge_runs, shared, write_run
from tracelake.llm.words import BASE, BASE_INVERSE, mixed

GRAM = 32
#: Passages whose segments are found together, so long texts need no more memory than short ones.
STRETCH = 1 << 18
#: Suffixes in one run, and passages compared at a time.
RUN, CHUNK = 100_000, 2_000_000
#: Repeated segments that one merge takes on average.
MERGE = 25_000
#: Passages around one gram that a merge takes; those of a more common gram are compared across tasks.
COMMON = 500_000
RUN_COLUMNS = ("sizes", "places", "rests", "lefts", "later")
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(BASE, STRETCH + (1 << 12)), _powers(BASE_INVERSE, STRETCH + (1 << 12))


def string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every string of ``width`` bytes in ``data``."""
    total = np.zeros(len(data) + 1, np.uint64)
    up, down = (_UP, _DOWN) if len(data) <= len(_UP) else (_powers(BASE, len(data)), _powers(BASE_INVERSE, len(data)))
    np.cumsum(_BYTE[data] * up[: len(data)], out=total[1:])
    return mixed((total[width:] - total[:-width]) * down[: len(data) - width + 1])


def segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last passage start, anchor, least gram of each segment, and whether the text has the gram again."""
    found = []
    span = length - GRAM + 1
    for at in range(0, max(0, len(text) - length + 1), STRETCH):
        grams = string_hashes(np.frombuffer(text[at : at + STRETCH + length - 1], np.uint8), GRAM)
        least, size = grams, 1
        while 2 * size <= span:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < span:
            least = np.minimum(least[: len(grams) - span + 1], least[span - size :])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        last = np.append(first[1:], len(least)) - 1
        key = least[first]
        reach = np.arange(span)
        anchor = first + (grams[first[:, None] + reach] == key[:, None]).argmax(axis=1)
        final = last + span - 1 - (grams[last[:, None] + span - 1 - reach] == key[:, None]).argmax(axis=1)
        found.append((first + at, last + at, anchor + at, key, final != anchor))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
    first, last, anchor, key, recurs = (np.concatenate(c) for c in zip(*found))
    _, which, times = np.unique(key, return_inverse=True, return_counts=True)
    return first, last, anchor, key, recurs | (times[which] > 1)


def _keys(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [segments(t, length) for t in batch["data"].to_pylist()]
            ends = pa.array(np.cumsum([0, *(len(f[3]) for f in found)], dtype=np.int32))
            keys = np.concatenate([np.empty(0, np.int64), *(f[3].view(np.int64) for f in found)])
            passages = np.concatenate([np.empty(0, np.int64), *(f[1] - f[0] + 1 for f in found)])
            column = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(keys), pa.array(passages)], ["key", "passages"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "twin": batch["twin"], "whole": batch["whole"], "segments": column})

    return run


def _runs(length: int, targets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted runs of the suffixes of repeated segments, one for each merge.

    Passages that a run itself repeats are told in ``later``; only the earliest of each has to be merged.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[Suffix, int]] = []

        def flush() -> pa.RecordBatch:
            held.sort()
            group = [s for s, _ in held]
            later, gone = repeats_in_order(group, [0, *(shared(a.text, b.text) for a, b in pairwise(group))], length)
            sent: dict[int, list[Suffix]] = defaultdict(list)
            for suffix, to in (h for h, g in zip(held, gone) if not g):
                sent[to].append(suffix)
            told = group[0].doc_id % targets
            sent.setdefault(told, [])
            rows = [{"target": t, "later": later.tobytes() if t == told else b""} | write_run(s) for t, s in sent.items()]
            held.clear()
            return pa.RecordBatch.from_pylist(rows, pa.schema([("target", pa.int32()), *((c, pa.binary()) for c in RUN_COLUMNS)]))

        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("doc_id", "twin", "data"))
            for doc_id, twin, text, numbers, common in zip(*columns, batch["repeated"], batch["common"]):
                first, last, anchor, key, recurs = segments(text, length)
                chosen = recurs.copy()
                chosen[numbers.values.to_numpy()] = True
                chosen[common.values.to_numpy()] = False
                target = (key % np.uint64(targets)).astype(np.int64)
                for i in np.flatnonzero(chosen):
                    for a, p, z in _parts(text, int(first[i]), int(anchor[i]), int(last[i])):
                        held.append((Suffix(text[p : z + length], text[a:p], doc_id, twin, a), int(target[i])))
                        if len(held) >= RUN:
                            yield flush()
        if held:
            yield flush()

    return run


def _parts(text: bytes, first: int, anchor: int, last: int) -> Iterator[tuple[int, int, int]]:
    """Cut a segment so that the passages of a part share their first least gram: first start, anchor, last start."""
    gram = text[anchor : anchor + GRAM]
    while anchor < last:
        yield first, anchor, anchor
        first, anchor = anchor + 1, text.index(gram, anchor + 1)
    yield first, anchor, last


def _spans(docs: np.ndarray, twins: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Columns ``doc_id, twin, begin, end`` of the bytes in the passages that start at the places given."""
    order = np.lexsort((starts, twins, docs))
    docs, twins, starts = docs[order], twins[order], starts[order]
    first = np.ones(len(starts), bool)
    first[1:] = (np.diff(starts) > 1) | (docs[1:] != docs[:-1]) | (twins[1:] != twins[:-1])
    return np.stack([docs[first], twins[first], starts[first], starts[np.roll(first, -1)] + length])


def repeats_in_order(group: Sequence[Suffix], same: Sequence[int], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns ``doc_id, twin, begin, end`` of the bytes in passages that an earlier one in ``group`` equals.

    Also tells which suffixes hold no other passages.  ``group`` is sorted and ``same`` holds what each suffix shares with the one before.  Two passages with
    the anchor at the same place are equal if their suffixes share the bytes from it on, which ``same`` tells,
    and the bytes before it agree, which the order of the reversed beginnings tells.
    """
    lefts = [s.left[::-1] for s in group]
    by_left = sorted(range(len(group)), key=lefts.__getitem__)
    same_left = np.array([0, *(shared(lefts[a], lefts[b]) for a, b in pairwise(by_left))])
    docs, twins, starts = (np.array(c, np.int64) for c in zip(*((s.doc_id, s.twin, s.start) for s in group)))
    # Bytes before the anchor in the first passage of each suffix, and in the last.
    most, least = np.array([len(x) for x in lefts]), length - np.array([len(s.text) for s in group])
    anchors, shares = starts + most, np.array(same)
    early = np.lexsort((anchors, twins, docs))
    left, kept, found = np.empty(len(group), np.int64), most - least + 1, [np.empty((3, 0), np.int64)]
    for before in range(least.min(), most.max() + 1):
        at = early[(least[early] <= before) & (before <= most[early])]
        right = np.cumsum(shares < length - before)
        left[by_left] = np.cumsum(same_left < before)
        _, first, which = np.unique(right[at] * (len(group) + 1) + left[at], return_index=True, return_inverse=True)
        source = at[first[which]]
        at = at[(docs[at] != docs[source]) | (twins[at] != twins[source]) | (anchors[at] != anchors[source])]
        kept[at] -= 1
        found.append(np.stack([docs[at], twins[at], anchors[at] - before]))
    return _spans(*np.concatenate(found, axis=1), length), kept == 0


def _merged(length: int) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        found = [np.frombuffer(told, np.int64).reshape(4, -1) for told in rows["later"].to_pylist()]
        group: list[Suffix] = []
        shares: list[int] = []
        size = 0
        for same, suffix in merge_runs(rows.to_pylist()):
            if same < GRAM and size >= CHUNK:
                found.append(repeats_in_order(group, shares, length)[0])
                group, shares, size = [], [], 0
            group.append(suffix)
            shares.append(same)
            size += len(suffix.left) + len(suffix.text) - length + 1
        if group:
            found.append(repeats_in_order(group, shares, length)[0])
        return pa.table(list(map(pa.array, np.concatenate(found, axis=1))), ["doc_id", "twin", "begin", "end"])

    return run


def _compared(group: list[Suffix], length: int) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """As ``repeats_in_order`` for whole passages in any order, by hash; also the hash and place of the others."""
    group.sort(key=lambda s: (s.doc_id, s.twin, s.start))
    data = np.frombuffer(b"".join(s.text for s in group), np.uint8)
    sizes = np.array([len(s.text) for s in group])
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(group)), counts)
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = string_hashes(data, length)[begins[owner] + shift]
    strings, earliest, which = np.unique(hashes, return_index=True, return_inverse=True)
    docs, twins, starts = (np.array(c, np.int64)[owner] for c in zip(*((s.doc_id, s.twin, s.start) for s in group)))
    starts += shift
    source = earliest[which]
    at = np.flatnonzero((docs != docs[source]) | (twins != twins[source]) | (starts != starts[source]))
    return _spans(docs[at], twins[at], starts[at], length), (strings.view(np.int64), docs[earliest], twins[earliest], starts[earliest])


def _common(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Passages around common grams: ranges that repeat an earlier one in the same task, and with their hash those that do not."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[Suffix] = []
        size = 0

        def flush() -> pa.RecordBatch:
            later, (strings, docs, twins, starts) = _compared(group, length)
            group.clear()
            columns = [np.concatenate(c) for c in zip(later, (docs, twins, starts, starts + length))]
            string = pa.concat_arrays([pa.nulls(later.shape[1], pa.int64()), pa.array(strings)])
            return pa.record_batch([*map(pa.array, columns), string], ["doc_id", "twin", "begin", "end", "string"])

        for batch in batches:
            for doc_id, twin, text, numbers in zip(*(batch[c].to_pylist() for c in ("doc_id", "twin", "data", "common"))):
                first, last, *_ = segments(text, length)
                for i in numbers:
                    a, b = int(first[i]), int(last[i]) + length
                    group.append(Suffix(text[a:b], b"", doc_id, twin, a))
                    size += b - a - length + 1
                    if size >= CHUNK:
                        yield flush()
                        size = 0
        if group:
            yield flush()

    return run


def _common_ranges(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, twin, begin, end`` of the bytes in passages around common grams that also start earlier."""
    seen = stored(docs.where(F.size("common") > 0).mapInArrow(_common(length), "doc_id long, twin long, begin long, end long, string long"), "common")
    undecided = seen.where("string IS NOT NULL")
    place = F.struct("doc_id", "twin", "begin")
    earliest = undecided.groupBy("string").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = undecided.join(stored(earliest, "earliest"), "string").where(place != F.col("earliest"))
    # Passages that start one after the other become one range.
    run = F.col("begin") - F.dense_rank().over(Window.partitionBy("doc_id", "twin").orderBy("begin"))
    joined = later.select("doc_id", "twin", "begin", "end", run.alias("run")).groupBy("doc_id", "twin", "run").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    return seen.where("string IS NULL").drop("string").unionByName(joined.drop("run"))


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, copy, ranges in zip(batch["data"].to_pylist(), batch["copy"].to_pylist(), batch["ranges"].to_pylist()):
                if copy and len(text) >= length:
                    ranges = [{"begin": 0, "end": len(text)}]
                at, parts, n = 0, [], 0
                for r in sorted(ranges or [], key=lambda r: r["begin"]):
                    if r["begin"] > at or not n:
                        parts.append(text[at : r["begin"]])
                        n += 1
                    at = max(at, r["end"])
                parts.append(text[at:])
                kept.append(b"".join(parts))
                spans.append(n)
                removed.append(len(text) - len(kept[-1]))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_bytes": pa.array([len(t) for t in batch["data"].to_pylist()], pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary()),
                "kept_text": pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()), "carried": batch["carried"],
            })

    return run


def remove_repeats(docs: DataFrame, length: int = 100, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before in the same one; strings do not
    cross documents and are judged on the input.  ``docs`` has ``doc_id, text``; a NULL text is
    empty.  Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs), ``kept`` (the
    remaining bytes), ``kept_text`` (the same without characters that lost a byte) and ``carried``
    (a struct of the columns named in ``carry``) of every row.  Repeated rows get equal answers, and rows without a
    doc_id are returned whole.  Different texts that share a doc_id are ordered by a hash of their text.
    """
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    carried = F.struct(F.lit(True).alias("row"), *carry).alias("carried")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), data.alias("data"), carried)
    rows = rows.withColumn("whole", F.xxhash64("data", F.octet_length("data")))
    # Only texts that share their doc_id with another one need their hash to be told apart.
    ids = rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("whole").alias("a"), F.max("whole").alias("b"))
    ids = stored(ids.where("a < b").select("doc_id", F.lit(True).alias("is_shared")), "shared_ids")
    rows = rows.join(ids, "doc_id", "left").withColumn("twin", F.when(F.col("is_shared"), F.col("whole")).otherwise(0)).drop("is_shared")
    named, one = rows.drop("carried").where("doc_id IS NOT NULL"), ["doc_id", "twin"]

    keyed = named.mapInArrow(_keys(length), "doc_id long, twin long, whole long, segments array<struct<key: long, passages: long>>")
    # A gram in several equal texts alone needs no look: all but the first of them go whole.
    repeated = keyed.select("whole", F.inline("segments")).groupBy("key").agg(F.min("whole").alias("a"), F.max("whole").alias("b"), F.sum("passages").alias("passages"))
    repeated = stored(repeated.where("a < b").select("key", (F.col("passages") > COMMON).alias("is_common")), "repeated")
    wholes = named.select(*one, F.sha2("data", 256).alias("sha"))
    earliest = stored(wholes.groupBy("sha").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id"), "copies")
    copies = stored(wholes.join(earliest, "sha").where("doc_id > first_id").select(*one).distinct(), "later")

    numbered = keyed.select(*one, F.posexplode("segments.key").alias("number", "key")).join(repeated, "key")
    numbers = stored(numbered.groupBy(*one).agg(
        F.collect_set(F.expr("IF(is_common, NULL, number)")).alias("repeated"), F.collect_set(F.expr("IF(is_common, number, NULL)")).alias("common")
    ), "numbers")
    total, common = numbers.agg(F.sum(F.size("repeated")), F.sum(F.size("common"))).first()
    firsts = named.drop("whole").join(numbers, one, "left").join(copies, one, "left_anti")
    firsts = firsts.withColumns({c: F.coalesce(c, F.array().cast("array<int>")) for c in ("repeated", "common")})
    if common:
        # Read twice: stored, so that the texts are shuffled once.
        firsts = stored(firsts, "firsts")
    runs = firsts.mapInArrow(_runs(length, max(1, (total or 0) // MERGE)), ", ".join(["target int", *(f"{c} binary" for c in RUN_COLUMNS)]))
    found = runs.groupBy("target").applyInArrow(_merged(length), "doc_id long, twin long, begin long, end long")
    if common:
        found = found.unionByName(_common_ranges(firsts, length))
    ranges = found.groupBy(*one).agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    notes = stored(ranges.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True), "ranges")
    marked = rows.join(notes, one, "left")
    columns = [("doc_id", "long"), ("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary"), ("kept_text", "string")]
    schema = reduce(lambda s, c: s.add(*c), columns, StructType()).add(marked.schema["carried"])
    return marked.mapInArrow(_cut(length), schema)
