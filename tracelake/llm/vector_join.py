"""Near-duplicate embeddings by an epsilon grid order join (Boehm et al., 2001).

Unit vectors are sorted by the grid cells of their leading principal coordinates, with cells
as wide as the greatest distance of a link.  The sorted sequence is joined with itself
recursively: two intervals whose bounding boxes lie too far apart are skipped with everything
in them, others are split, until pairs of blocks remain and are compared in full.  A block holds
up to a whole label, so few copies of a vector travel: one for each block that it may have links in.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from tracelake.llm.sampling import sampled
from tracelake.llm.storage import stored
from tracelake.operators.components import connected_components

#: Principal coordinates that the grid and the boxes use.
COORDINATES = 6
#: Vectors that the principal directions are fitted on; they decide how much is skipped, not what is found.
SAMPLE = 4096
#: Vectors of one label in a block, and about how many vectors of small labels share one.
BLOCK = 65536
SHARED = 4096
#: Intervals that one interval is split into.
FAN_OUT = 8
#: Cosines that a task holds at once.
CELLS = 1 << 22


def _units(vectors: np.ndarray) -> np.ndarray:
    """Each row at length one in double precision; NaN for one without a direction."""
    vectors = vectors.astype(float)
    top = np.abs(vectors).max(axis=1, keepdims=True)
    with np.errstate(invalid="ignore"):
        vectors /= np.where((top > 0) & (top < np.inf), top, np.nan)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _keyed(kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors as bytes of numbers of ``kind``, with a key that equal directions of one label share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.fill_null(pc.list_value_length(batch["embedding"]), 0).to_numpy(zero_copy_only=False)
            numbers = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(kind)  # a NULL component becomes NaN
            starts, labels = np.cumsum(widths) - widths, batch["label"].to_pylist()
            keys, vectors = [None] * len(widths), [None] * len(widths)
            for width in np.unique(widths[widths > 0]):
                at = np.flatnonzero(widths == width)
                rows = numbers[starts[at][:, None] + np.arange(width)]
                for i, row, unit in zip(at, rows, _units(rows)):
                    if labels[i] is not None and not np.isnan(unit[0]):
                        keys[i] = hashlib.blake2b(b"%d:" % labels[i] + unit.tobytes(), digest_size=16).digest()
                        vectors[i] = row.tobytes()
            columns = {"vec_id": batch["vec_id"], "label": batch["label"], "key": pa.array(keys, pa.binary()), "vector": pa.array(vectors, pa.binary())}
            yield pa.record_batch(columns)

    return run


def _read(vectors: list[bytes], kind: str) -> np.ndarray:
    """Unit vectors from bytes of equal length."""
    return _units(np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1))


def _directions(vectors: DataFrame, kind: str) -> np.ndarray:
    """Leading principal directions of a sample, as columns; shorter vectors count as padded with zeros."""
    found = [_read([r["vector"]], kind)[0] for r in sampled(vectors.select("vec_id", "vector"), "vec_id", F.lit(0), SAMPLE).collect()]
    width = max(map(len, found), default=1)
    sample = np.array([np.pad(v, (0, width - len(v))) for v in found]) if found else np.zeros((1, 1))
    _, axes = np.linalg.eigh(np.cov(sample.T, bias=True).reshape(width, width))
    return axes[:, ::-1][:, :COORDINATES]


def _placed(axes: np.ndarray, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = []
            for vector in batch["vector"].to_pylist():
                v = _read([vector], kind)[0][: len(axes)]
                spots.append((v @ axes[: len(v)]).tolist())
            yield batch.append_column("spot", pa.array(spots, pa.list_(pa.float64())))

    return run


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each ``a`` and ``b``; ``root`` holds the lowest member of everyone's group."""
    while len(a):
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _linked(least: float, kind: str) -> Callable[[pa.Table], pa.Table]:
    """Links of each vector within a pair of blocks, and the smallest id that they lead to there."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, block, copies = (rows[c].to_numpy() for c in ("vec_id", "block", "copies"))
        low, high = block.min(), block.max()
        links, root = np.zeros(len(ids)), np.arange(len(ids))
        _, kinds = np.unique(np.stack([rows["label"].to_numpy(), rows["width"].to_numpy()]), axis=1, return_inverse=True)
        order = np.argsort(kinds.ravel(), kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(kinds.ravel()[order])) + 1):
            units = _read(rows["vector"].take(pa.array(at)).to_pylist(), kind)
            one, other = block[at] == low, block[at] == high
            a, b, left, right = at[one], at[other], units[one], units[other]
            step = max(1, CELLS // max(1, len(b)))
            for start in range(0, len(a), step):
                # Within one block, each pair is looked at from its first vector alone.
                skip = start if low == high else 0
                i, j = np.nonzero(left[start : start + step] @ right[skip:].T >= least)
                i, j = a[start + i], b[skip + j]
                if low == high:
                    i, j = i[i < j], j[i < j]
                if len(i):
                    links += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                    _unite(root, i, j)
        at = np.flatnonzero(links)
        return pa.table({"key": rows["key"].take(pa.array(at)), "vec_id": ids[at], "linked": links[at].astype(np.int64), "root": ids[root[at]]})

    return run


def _interval_pairs(blocks: DataFrame, count: int, reach: float) -> DataFrame:
    """Pairs ``a <= b`` of blocks that may hold links, by splitting pairs of intervals from the whole sequence down."""
    corner = lambda f, name: F.array(*(f(F.col(name)[i]) for i in range(COORDINATES + 2))).alias(name)

    def near() -> Column:
        gaps = F.transform(
            F.arrays_zip("low_a", "high_a", "low_b", "high_b"),
            lambda x: F.greatest(x["low_a"] - x["high_b"], x["low_b"] - x["high_a"], F.lit(0.0)),
        )
        # Labels and widths must overlap; the other coordinates may be apart by the reach.
        return F.aggregate(F.transform(gaps, lambda g, i: F.when((i < 2) & (g > 0), 9.0).otherwise(g * g)), F.lit(0.0), lambda a, b: a + b) <= reach**2

    pairs = blocks.sparkSession.range(1).select(F.col("id").alias("a"), F.col("id").alias("b"))
    for level in reversed(range(max(1, math.ceil(math.log(max(count, 2), FAN_OUT))))):
        nodes = blocks.groupBy(F.floor(F.col("number") / FAN_OUT**level).alias("node")).agg(corner(F.min, "low"), corner(F.max, "high"))
        nodes = stored(nodes.withColumn("parent", F.floor(F.col("node") / FAN_OUT)), "intervals")
        for side in ("a", "b"):
            child = nodes.select(F.col("parent").alias(side), F.col("node").alias(f"node_{side}"), F.col("low").alias(f"low_{side}"), F.col("high").alias(f"high_{side}"))
            pairs = pairs.join(child, side)
        pairs = stored(pairs.where((F.col("node_a") <= F.col("node_b")) & near()).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), "pairs")
    return pairs


def _dealt(firsts: DataFrame, axes: np.ndarray, reach: float, kind: str) -> DataFrame:
    """``firsts`` with the pairs ``a <= b`` of blocks that each vector is compared in, and its own ``block``."""
    placed = StructType([*firsts.schema, StructField("spot", ArrayType(DoubleType()))])
    cells = [F.floor(F.get("spot", F.lit(i)) / reach) for i in range(COORDINATES)]
    order = [F.col("label"), F.col("width"), *cells, F.col("vec_id")]
    place = F.monotonically_increasing_id()
    ordered = firsts.mapInArrow(_placed(axes, kind), placed).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumns({"part": F.shiftright(place, 33), "local": place.bitwiseAND((1 << 33) - 1)}), "ordered")
    lengths = {r["part"]: r["n"] for r in ordered.groupBy("part").agg(F.count("*").alias("n")).collect()}
    starts, count = [], 0
    for part in sorted(lengths):
        starts.append((part, count))
        count += lengths[part]
    first = F.broadcast(ordered.sparkSession.createDataFrame(starts, "part long, start long"))
    ordered = ordered.join(first, "part").withColumn("position", F.col("start") + F.col("local"))
    # A label begins a new block, or shares one with labels that begin close before it.
    begins = ordered.groupBy("label", "width").agg(F.min("position").alias("begin"))
    block = F.floor(F.col("begin") / SHARED) + F.floor((F.col("position") - F.col("begin")) / BLOCK)
    ordered = ordered.join(begins, ["label", "width"]).withColumn("block", block)

    spot = F.concat(F.array(F.col("label").cast("double"), F.col("width").cast("double")), "spot")
    corner = lambda f: F.array(*(f(F.coalesce(F.get(spot, F.lit(i)), F.lit(0.0))) for i in range(COORDINATES + 2)))
    blocks = stored(ordered.groupBy(F.col("block").alias("number")).agg(corner(F.min).alias("low"), corner(F.max).alias("high")), "blocks")
    pairs = _interval_pairs(blocks, count // SHARED + 1, reach)
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    return ordered.select(*firsts.columns, "block").join(F.broadcast(sides), "block")


def link_vectors(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    ``vectors`` has ``vec_id, label, embedding``; other columns are ignored.  Returns one row
    each: ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (smallest
    vec_id reachable) and ``kept`` (whether that is its own).  A vector without a label, without a
    direction (NULL, empty, zero) or with a NULL or non-finite component links with nothing,
    nor do vectors of different widths.  Equal vectors are compared once and counted each.
    """
    single = vectors.schema["embedding"].dataType == ArrayType(FloatType(), vectors.schema["embedding"].dataType.containsNull)
    kind, numbers = ("float32", "array<float>") if single else ("float64", "array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast(numbers).alias("embedding"))
    # Read again for each use: the vectors themselves are stored only once, in order.
    keyed = rows.mapInArrow(_keyed(kind), "vec_id long, label long, key binary, vector binary")
    keys = stored(keyed.select("vec_id", "key"), "keys")
    copies = stored(keys.where("key IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "copies")
    known = keyed.where("key IS NOT NULL AND vec_id IS NOT NULL")
    firsts = known.groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    firsts = firsts.join(copies.select("key", "copies"), "key").withColumn("width", F.octet_length("vector"))

    reach = math.sqrt(max(0.0, 2 - 2 * least_cosine)) + 1e-9
    found = _dealt(firsts, _directions(known, kind), reach, kind).groupBy("a", "b")
    found = stored(found.applyInArrow(_linked(least_cosine, kind), "key binary, vec_id long, linked long, root long"), "links")
    totals = found.groupBy("key").agg(F.sum("linked").alias("linked"))
    groups = connected_components(found, "vec_id", "root").withColumnRenamed("id", "first_id")
    answer = keys.join(copies, "key").join(totals, "key", "left").join(groups, "first_id", "left")
    linked = answer.select(
        "vec_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    alone = keys.where("key IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
