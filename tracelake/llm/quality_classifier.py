"""Quality scores from a factorisation machine (Rendle, 2010).

A text is a sparse vector of hashed words and structure statistics.  Besides a weight, each
feature has a short vector; the dot products of these vectors weigh every pair of features.
The sum over all pairs is half the difference between the square of the summed vectors and the
sum of their squares, so a text is scored in one pass over its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.sampling import sampled
from tracelake.llm.words import word_hashes

WORD_BUCKETS = 1 << 13
FACTORS = 6
#: Labelled documents that the model is fitted on.
SAMPLE = 5000
EPOCHS = 12
BATCH = 100
RATE = 0.08
DECAY = 1e-5
STATISTICS = ("bias", "length", "word_length", "distinct", "upper", "symbols", "bars", "digits", "lines", "other")
_KIND = np.full(256, len(STATISTICS) - 1, np.uint8)
for _chars, _name in ((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "upper"), (b"#*$%&<>!", "symbols"), (b"|", "bars"), (b"0123456789", "digits"), (b"\n", "lines")):
    _KIND[list(_chars)] = STATISTICS.index(_name)
_KIND[list(b"abcdefghijklmnopqrstuvwxyz ")] = 0
_KIND[128:] = 0


@dataclass
class Machine:
    weights: np.ndarray
    factors: np.ndarray


def _features(text: bytes, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values; word values have length one together."""
    buckets, counts = np.unique(words >> np.uint64(64 - 13), return_counts=True)
    values = np.sqrt(counts)
    kinds = np.zeros(len(STATISTICS))
    for at in range(0, len(text), 1 << 20):
        kinds += np.bincount(_KIND[np.frombuffer(text[at : at + (1 << 20)], np.uint8)], minlength=len(STATISTICS))
    stats = np.sqrt(kinds / max(1, len(text)))
    n = max(1, len(words))
    stats[:4] = 1, np.log1p(len(words)) / 10, np.log1p(len(text) / n) / 3, len(np.unique(words)) / n
    index = np.concatenate([np.arange(len(STATISTICS)), buckets.astype(np.int64) + len(STATISTICS)])
    return index, np.concatenate([stats, values / max(1.0, np.linalg.norm(values))])


def _all_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts.to_pylist()]
    return (_features(t, w) for t, w in zip(data, word_hashes(data), strict=True))


def _margin(model: Machine, index: np.ndarray, values: np.ndarray) -> float:
    scaled = model.factors[index] * values[:, None]
    return float(model.weights[index] @ values + 0.5 * (scaled.sum(axis=0) ** 2 - (scaled**2).sum(axis=0)).sum())


def _probability(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_machine(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit on about SAMPLE labelled documents; ``labels`` has ``doc_id, label`` (0 or 1).

    Rows with a NULL id or label are left out; without labelled
    documents every text scores one half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_all_features(batch["text"]))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "label": batch["label"],
                "index": pa.array([i.astype(np.int32).tobytes() for i, _ in found], pa.binary()),
                "value": pa.array([v.astype(np.float32).tobytes() for _, v in found], pa.binary()),
            })

    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    chosen = F.broadcast(sampled(known, "doc_id", F.lit(0), SAMPLE))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(chosen, "doc_id")
    found = rows.mapInArrow(run, "doc_id long, label int, index binary, value binary").collect()
    found.sort(key=lambda r: (r["doc_id"], r["label"]))
    examples = [(np.frombuffer(r["index"], np.int32), np.frombuffer(r["value"], np.float32).astype(float)) for r in found]
    target = np.array([r["label"] for r in found], float)

    draw = np.random.default_rng(11)
    size = WORD_BUCKETS + len(STATISTICS)
    model = Machine(np.zeros(size), draw.normal(0, 0.02, (size, FACTORS)))
    slope_w, slope_f = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6)
    for _ in range(EPOCHS):
        order = draw.permutation(len(examples))
        for at in range(0, len(order), BATCH):
            step_w, step_f = np.zeros(size), np.zeros((size, FACTORS))
            for i in order[at : at + BATCH]:
                index, x = examples[i]
                error = _probability(_margin(model, index, x)) - target[i]
                scaled = model.factors[index] * x[:, None]
                step_w[index] += error * x
                step_f[index] += error * x[:, None] * (scaled.sum(axis=0) - scaled)
            for values, step, slope in ((model.weights, step_w, slope_w), (model.factors, step_f, slope_f)):
                step += DECAY * BATCH * values
                slope += step**2
                values -= RATE * step / np.sqrt(slope)
    return model


def score_quality(docs: DataFrame, model: Machine) -> DataFrame:
    """``doc_id, score`` of every row from its whole text; a NULL text scores as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(_probability(_margin(model, i, v))) for i, v in _all_features(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
