"""Language identification by nearest centroid.

A text is a vector of hashed byte trigrams, weighted by TF-IDF and normalised.  Each language
has several centroids, found by clustering a sample of its documents; a text gets the language
of the centroid with the greatest cosine, and is rejected if it is farther from it than
the centroid's own documents lead one to expect.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.sampling import sampled

UNKNOWN = "und"
DIMENSIONS = 4096
CENTROIDS = 3
#: Documents of each language that the centroids are fitted on.
SAMPLE = 400
#: A document is rejected below this share of the cosine that all but the FARTHEST share of its centroid's sample reach.
MARGIN, FARTHEST = 0.9, 0.01
#: Documents that a centroid needs for a limit of its own; with fewer, that of the whole language counts.
ENOUGH = 50
#: Trigrams at which a text reaches about seven tenths of the cosine of a long one.
SHORT = 100
#: ASCII characters other than letters count as spaces.
_SPACED = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_SCHEMA = "doc_id long, lang_pred string, score double, rejected boolean"


@dataclass
class Centroids:
    languages: list[str]
    vectors: np.ndarray
    limits: np.ndarray
    idf: np.ndarray


def _trigram_counts(text: str) -> np.ndarray:
    letters = b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_SPACED).split())
    b = np.frombuffer(b" " + letters + b"  ", np.uint8).astype(np.uint32)
    grams = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    return np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=DIMENSIONS)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vector of square-rooted counts times IDF."""
    v = np.sqrt(counts) * idf
    return (v / max(np.linalg.norm(v), 1e-12)).astype(np.float32)


def _expected(trigrams: np.ndarray | int) -> np.ndarray | float:
    """How much of a long text's cosine a text of so many trigrams can be expected to have."""
    return np.sqrt(trigrams / (trigrams + SHORT))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for text in batch["text"].to_pylist():
            total += _trigram_counts(text) > 0
            n += 1
    if n:
        yield pa.record_batch({"dim": pa.array(range(-1, DIMENSIONS), pa.int32()), "n": pa.array([n, *total], pa.int64())})


def _clustered(vectors: np.ndarray) -> np.ndarray:
    """Unit centroids by spherical k-means, started from documents far from each other."""
    centres = vectors.mean(axis=0, keepdims=True)
    for _ in range(min(CENTROIDS, len(vectors)) - 1):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(10):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = np.array([vectors[nearest == i].mean(axis=0) for i in np.unique(nearest)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return centres


def _limits(vectors: np.ndarray, centres: np.ndarray, expected: np.ndarray) -> list[float]:
    """Least cosine that each centroid accepts, for a long text.

    A document is judged without its own part in its centroid, as one that was not learned would be.
    """
    cosines = vectors @ centres.T
    nearest = cosines.argmax(axis=1)
    others = np.array([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])[nearest] - vectors
    length = np.linalg.norm(others, axis=1)
    own = np.where(length > 1e-6, (vectors * others).sum(axis=1) / np.maximum(length, 1e-12), 0.0)
    cosines[np.arange(len(vectors)), nearest] = own
    reached = cosines.max(axis=1) / expected
    whole = np.quantile(reached, FARTHEST)
    groups = [reached[nearest == i] for i in range(len(centres))]
    return [MARGIN * (min(whole, np.quantile(g, FARTHEST)) if len(g) >= ENOUGH else whole) for g in groups]


def fit_centroids(docs: DataFrame) -> Centroids:
    """Learn from ``doc_id, text, lang``: IDF from every row, centroids from SAMPLE rows a language.

    Rows with a NULL or letterless text or a NULL language are left out.  Without any row the
    result knows no language.
    """
    rows = docs.select("doc_id", "text", "lang").where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    seen = rows.select("text").mapInArrow(_document_frequencies, "dim int, n long").groupBy("dim").agg(F.sum("n").alias("n"))
    counts = np.zeros(DIMENSIONS + 1)
    for r in seen.collect():
        counts[r["dim"] + 1] = r["n"]
    idf = np.log((1 + counts[0]) / (1 + counts[1:])) + 0.1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            yield pa.record_batch({
                "lang": batch["lang"], "vector": pa.array([_weighted(_trigram_counts(t), idf).tobytes() for t in texts], pa.binary()),
                "trigrams": pa.array([int(_trigram_counts(t).sum()) for t in texts], pa.int64()),
            })

    sample = sampled(rows, "doc_id", F.col("lang"), SAMPLE).select("lang", "text")
    by_language: dict[str, list[tuple[bytes, int]]] = {}
    for r in sample.mapInArrow(vectors, "lang string, vector binary, trigrams long").collect():
        by_language.setdefault(r["lang"], []).append((bytes(r["vector"]), r["trigrams"]))
    model = Centroids([], np.zeros((0, DIMENSIONS), np.float32), np.zeros(0), idf)
    for lang, found in sorted(by_language.items()):
        found.sort()
        own = np.array([np.frombuffer(v, np.float32) for v, _ in found])
        centres = _clustered(own)
        model.languages += [lang] * len(centres)
        model.vectors = np.vstack([model.vectors, centres.astype(np.float32)])
        model.limits = np.append(model.limits, _limits(own, centres, _expected(np.array([n for _, n in found]))))
    return model


def identify_language(docs: DataFrame, model: Centroids) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` of every row from its whole text.

    ``score`` is the cosine to the nearest centroid.  A text that is NULL or has no letter
    gets ``und``, score 0 and is rejected, as does any text under a model without languages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, rejected = [], [], []
            for text in batch["text"].to_pylist():
                if text is None or not model.languages or not any(map(str.isalpha, text)):
                    langs.append(UNKNOWN), scores.append(0.0), rejected.append(True)
                    continue
                counts = _trigram_counts(text)
                cosines = model.vectors @ _weighted(counts, model.idf)
                best = int(cosines.argmax())
                langs.append(model.languages[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
                rejected.append(bool(cosines[best] < model.limits[best] * _expected(counts.sum())))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "lang_pred": pa.array(langs, pa.string()),
                "score": pa.array(scores, pa.float64()), "rejected": pa.array(rejected, pa.bool_()),
            })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, _SCHEMA)
