"""Quality rules: fixed limits, then robust multivariate outliers within each language and source.

Four statistics of every text are transformed to be roughly normal in ordinary prose.  Each
language and source gets a minimum-covariance-determinant estimate (Rousseeuw, 1984): the
mean and covariance of the three quarters of its documents that lie closest together, found by
concentration steps from the medians.  Documents far from it by Mahalanobis distance are
rejected.  Everything is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.storage import stored

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Transformed statistics, each with the least standard deviation it is given.
SPREADS = {"word_length": 0.12, "symbols": 0.06, "dup_lines": 0.15, "repeats": 0.15}
#: Share of a group's documents that the estimate rests on.
CORE = 0.75
#: For four normal variables, the covariance of the nearest three quarters is this much too small.
CORE_FACTOR = 1.486
CONCENTRATION_STEPS = 3
#: Squared distance that one normal document in 100,000 exceeds (chi-squared, 4 degrees of freedom).
MAX_DISTANCE = 28.47


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda x, i: F.least(F.lit(3), x - F.coalesce(F.get(places, i - 1), F.lit(-3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(x["h"] == F.get(ordered, i)["h"], F.lit(False))
        twice = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return _let(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    def windows(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(ordered, repeated))

    return _let(windows(words), count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the word, symbol, line and repetition counts of each whole text.

    Words are runs of characters other than the white space 0x20 and 0x09-0x0D.  A NULL
    text has no words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                    F.col("source").cast("string").alias("source"), text.alias("text"))
        .select("doc_id", "lang", "source", _let(
            F.array_remove(F.split("text", r"[ \t-\r]+"), ""),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeated_words(w).cast("long").alias("n_repeat_words"),
            )).alias("s"),
            (F.length("text") - F.length(F.regexp_replace("text", f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("l"))
        .select("doc_id", "lang", "source", "s.n_words", "s.word_chars", "n_symbols",
                F.col("l.dup").cast("long").alias("n_dup_lines"), "s.n_repeat_words", F.col("l.n").cast("long").alias("n_lines"))
    )


def _transformed() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _squared_distance(names: list[str]) -> Column:
    """Mahalanobis distance from the triangular factor ``l_i_j`` by forward substitution."""
    z: list[Column] = []
    for i, name in enumerate(names):
        z.append((F.col(name) - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{j}") * z[j] for j in range(i)), F.lit(0.0))) / F.col(f"l_{i}_{i}"))
    return reduce(lambda a, b: a + b, (x * x for x in z))


def _factored(core: DataFrame, names: list[str]) -> DataFrame:
    """Mean ``m_i`` and Cholesky factor ``l_i_j`` of each group's covariance over ``core``."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    out = core.groupBy("grouping").agg(
        *(F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)),
        *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs),
    )
    for i, j in pairs:
        rest = sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        value = F.col(f"c_{i}_{j}") * CORE_FACTOR
        if i == j:
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(value + SPREADS[names[i]] ** 2 - rest))
        else:
            out = out.withColumn(f"l_{i}_{j}", (value - rest) / F.col(f"l_{j}_{j}"))
    return out.drop(*(f"c_{i}_{j}" for i, j in pairs))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: ``base_failed``, ``distance`` and ``kept``.

    ``docs`` has ``doc_id, text, lang, source``; other columns are ignored and any value may
    be NULL (a NULL language or source is a group of its own).  A text fails the fixed limits
    with fewer than MIN_WORDS words or more than MAX_REPEAT_PERCENT of its words in repeated
    windows; only texts that pass them shape the estimates.  ``distance`` is the squared
    Mahalanobis distance, NULL where no text of the group passes.  Small groups lean on the
    least spreads, so a lone document is kept.  Repeated rows get equal verdicts.
    """
    names = list(SPREADS)
    part = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("-"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = text_statistics(docs).withColumns(_transformed())
    rows = stored(rows.withColumns({"base_failed": failed, "grouping": F.concat(part(F.col("lang")), F.lit("\n"), part(F.col("source")))}), "statistics")

    sound = rows.where("NOT base_failed").select("grouping", *names)
    params = sound.groupBy("grouping").agg(*(F.percentile_approx(n, 0.5, 1000).alias(f"m_{i}") for i, n in enumerate(names)))
    for i, n in enumerate(names):
        params = params.withColumns({f"l_{i}_{j}": F.lit(SPREADS[n] if i == j else 0.0) for j in range(i + 1)})
    for _ in range(CONCENTRATION_STEPS):
        measured = sound.join(stored(params, "estimates"), "grouping").select("grouping", *names, _squared_distance(names).alias("d"))
        limits = stored(measured.groupBy("grouping").agg(F.percentile_approx("d", CORE, 1000).alias("limit")), "limits")
        params = _factored(measured.join(limits, "grouping").where("d <= limit"), names)
    return rows.join(stored(params, "estimates"), "grouping", "left").select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        _squared_distance(names).alias("distance"),
    ).withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))
