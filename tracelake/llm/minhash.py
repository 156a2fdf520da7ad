"""Near-duplicate documents by b-bit MinHash (Li and Koenig, 2010).

A document's set holds its distinct shingles of five words.  Documents that agree in a
whole band of minima are candidates.  Only the low bits of the minima are kept: the share
of equal bits, corrected for chance agreement, estimates the similarity of two candidates,
and pairs that pass are confirmed on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.storage import stored
from tracelake.llm.words import mixed, word_hashes
from tracelake.operators.components import connected_components

SHINGLE = 5
#: Minima in a band, and bits kept of each minimum.
ROWS, BITS = 8, 2
#: Chance that no band of a pair just at the threshold agrees.
MISS = 1e-5
#: Standard deviations by which an estimate may fall short before the full sets are compared.
SLACK = 5
#: Documents, and bytes of text, in one block of a candidate group.
BLOCK_DOCUMENTS, BLOCK_BYTES = 128, 16 << 20

_STEPS = [np.uint64(x) for x in (0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)]


def band_count(percent: int) -> int:
    """Bands needed so that a pair at the threshold is missed with probability MISS at most."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes; fewer words than a shingle make one of the whole sequence."""
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    n = len(words) - width + 1
    total = np.full(n, np.uint64(width), np.uint64)
    for i in range(width):
        total += words[i : i + n] * _STEPS[i]
    return np.unique(mixed(total))


def _ascii_lower(texts: pa.Array) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts.to_pylist()]


def _sketcher(bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(7)
        odd = (draw.integers(1 << 31, size=(bands * ROWS, 1), dtype=np.uint32) << 1) | np.uint32(1)
        flip = draw.integers(1 << 32, size=(bands * ROWS, 1), dtype=np.uint32)
        band_steps = mixed(np.arange(1, bands * ROWS + 1, dtype=np.uint64)).reshape(bands, ROWS) | np.uint64(1)
        for batch in batches:
            texts = _ascii_lower(batch["text"])
            sizes, keys, band_keys, bits = [], [], [], []
            for words in word_hashes(texts):
                shingles = shingle_set(words)
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), band_keys.append(None), bits.append(None)
                    continue
                keys.append(np.array([shingles.sum(), mixed(shingles ^ _STEPS[0]).sum()]).tobytes())
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                lowest = np.full(bands * ROWS, 0xFFFFFFFF, np.uint32)
                for at in range(0, len(short), 512):
                    np.minimum(lowest, ((short[at : at + 512] ^ flip) * odd).min(axis=1), out=lowest)
                band_keys.append(mixed((lowest.reshape(bands, ROWS) * band_steps).sum(axis=1)).view(np.int64))
                low = (lowest >> np.uint32(4)).astype(np.uint8) & np.uint8((1 << BITS) - 1)
                bits.append(np.packbits((low[:, None] >> np.arange(BITS, dtype=np.uint8)) & 1).tobytes())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_key": pa.array(keys, pa.binary()),
                    "bands": pa.array(band_keys, pa.list_(pa.int64())),
                    "bits": pa.array(bits, pa.binary()),
                }
            )

    return run


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of every signature of ``a`` to every one of ``b`` from their packed low bits."""
    apart = a[:, None, :] ^ b[None, :, :]
    pairs = (apart | (apart >> np.uint8(1))) & np.uint8(0x55)
    equal = 1 - np.bitwise_count(pairs).sum(axis=2, dtype=np.int64) / (a.shape[1] * 8 // BITS)
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


def _confirmed(percent: int, bands: int) -> Callable[[pa.Table], pa.Table]:
    """Links inside one pair of blocks: enough of them to connect all documents that are linked."""
    chance = 2.0**-BITS
    share = chance + (1 - chance) * percent / 100
    cut = percent / 100 - SLACK * math.sqrt(share * (1 - share) / (bands * ROWS)) / (1 - chance)

    def run(rows: pa.Table) -> pa.Table:
        ids, block = rows["doc_id"].to_numpy(), rows["block"].to_numpy()
        bits = np.array([np.frombuffer(b, np.uint8) for b in rows["bits"].to_pylist()])
        first = np.flatnonzero(block == block.min())
        second = np.flatnonzero(block == block.max())
        near = estimated_similarity(bits[first], bits[second]) >= cut
        near &= ids[first][:, None] != ids[second][None, :]
        if len(first) == len(ids):
            near = np.triu(near)
        used = np.zeros(len(ids), bool)
        used[first[near.any(axis=1)]] = True
        used[second[near.any(axis=0)]] = True
        sets: list[np.ndarray] = [np.empty(0, np.uint64)] * len(ids)
        at = np.flatnonzero(used)
        texts = _ascii_lower(rows["text"].take(pa.array(at)))
        for i, words in zip(at, word_hashes(texts), strict=True):
            sets[i] = shingle_set(words)
        label = np.arange(len(ids))
        links = []
        for row, i in enumerate(first):
            others = second[near[row]]
            others = others[label[others] != label[i]]
            if not len(others):
                continue
            lengths = np.array([len(sets[j]) for j in others])
            joined = np.concatenate([sets[j] for j in others])
            place = np.minimum(np.searchsorted(sets[i], joined), len(sets[i]) - 1)
            common = np.add.reduceat((sets[i][place] == joined).astype(np.int64), np.cumsum(lengths) - lengths)
            for j in others[100 * common >= percent * (lengths + len(sets[i]) - common)]:
                if label[j] != label[i]:
                    label[label == label[j]] = label[i]
                    links.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets A and B have ``100 * |A & B| >= percent * |A | B|``.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (columns
    ``doc_id`` and ``text``; others are ignored).  ``component_id`` is the smallest doc_id
    reachable over links, ``kept`` marks the row that carries it.  Documents without words
    (NULL or blank text) have an empty set and stand alone, as do rows without a doc_id.
    Repeated rows get the same answer.  Copies with equal sets are collapsed before the
    search; larger candidate groups are compared in pairs of bounded blocks.
    """
    bands = band_count(percent)
    schema = "doc_id long, n_bytes long, n_shingles long, set_key binary, bands array<long>, bits binary"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(rows.mapInArrow(_sketcher(bands), schema), "sketches")

    known = sketches.where("doc_id IS NOT NULL")
    copies = stored(known.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "copies")
    tagged = stored(known.join(copies, "set_key", "left").select(
        "doc_id", "n_shingles", "first_id", "n_bytes",
        *(F.when(F.col("doc_id") == F.col("first_id"), F.col(c)).alias(c) for c in ("bands", "bits")),
    ), "tagged")
    firsts = tagged.where("doc_id = first_id").dropDuplicates(["doc_id"])

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"))
    buckets = stored(buckets.where("lowest < highest").drop("highest"), "buckets")
    groups = connected_components(banded.join(buckets, "band"), "doc_id", "lowest")

    members = stored(groups.withColumnRenamed("id", "doc_id").join(firsts.select("doc_id", "n_bytes", "bits"), "doc_id"), "members")
    sizes = members.groupBy("component_id").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_bytes") / BLOCK_BYTES)).cast("int").alias("blocks")
    )
    placed = members.join(stored(sizes, "sizes"), "component_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    texts = rows.where("doc_id IS NOT NULL").join(placed.select("doc_id", "component_id", "blocks", "block", "bits"), "doc_id")
    paired = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = (
        paired.groupBy("component_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .applyInArrow(_confirmed(percent, bands), "a long, b long")
    )
    found = connected_components(links, "a", "b").select(F.col("id").alias("first_id"), "component_id")
    answer = tagged.join(found, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id")
    )
    unnamed = sketches.where("doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return answer.unionByName(unnamed).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
