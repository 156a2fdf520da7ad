"""Words one typing error apart, found by walking a trie of the vocabulary level by level.

The trie is a table of edges.  A node is a beginning of words after which they go on differently,
an edge the stretch to the next such node.  The frontier holds words that have used up their one
edit and must now follow the trie letter for letter; each round joins it with the edges.

Every word is also spelt backwards.  Two words one edit apart agree in the first or the last
half, so a walk only starts where half of a word is behind it and few words are left to meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.storage import stored

#: Letters of a word: A-Z, a-z and the range from capital A with grave to y with diaeresis.
WORD = re.compile("[A-Za-z\u00C0-\u00FF]+")
#: Distinct words that a task counts before it hands their counts on.
HELD_WORDS = 200_000


def words_of(text: str) -> list[str]:
    """The runs of letters of a text, with only A-Z lower-cased."""
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def _counted(least_length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def emit(counts: Counter[str]) -> pa.RecordBatch:
        kept = [w for w in counts if len(w) >= least_length]
        return pa.record_batch({"word": pa.array(kept, pa.string()), "n": pa.array([counts[w] for w in kept], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text.as_py() or ""))
                if len(counts) > HELD_WORDS:
                    yield emit(counts)
                    counts = Counter()
        yield emit(counts)

    return run


def count_words(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word, n`` for words of at least so many letters that occur at least so often in all texts.

    A NULL text has no words.  Repeated rows each count.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(_counted(least_length), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _rest(spelling: str, at: Column) -> Column:
    return F.substr(F.col(spelling), at + 1)


def _trie(words: DataFrame) -> DataFrame:
    """A row for each node that a word passes after about half its letters, with its edge from there.

    ``letter`` is the code point that the edge starts with, 0 where the word ends.
    """
    half = F.floor(F.length("word") / 2)
    both = words.select("word", F.inline(F.array(
        F.struct(F.lit("f").alias("side"), F.col("word").alias("spelling"), half.alias("half")),
        F.struct(F.lit("b").alias("side"), F.reverse("word").alias("spelling"), (F.length("word") - half).alias("half")),
    )))
    # One letter more than half: a longer neighbour has its own half one letter later.
    places = both.withColumn("at", F.explode(F.sequence(F.greatest(F.col("half") - 1, F.lit(0)), F.length("spelling").cast("long"))))
    places = places.select(
        "*", F.xxhash64("side", F.left("spelling", F.col("at"))).alias("node"), F.ascii(_rest("spelling", F.col("at"))).alias("letter")
    )
    forks = places.groupBy("node").agg(F.min("letter").alias("a"), F.max("letter").alias("b")).where("a < b").select("node")
    along = Window.partitionBy("side", "word").orderBy("at")
    steps = places.join(forks, "node").withColumns({"child": F.lead("node").over(along), "until": F.lead("at").over(along)})
    label = F.when(F.col("until").isNull(), _rest("spelling", F.col("at"))).otherwise(
        F.substr("spelling", F.col("at") + 1, F.col("until") - F.col("at"))
    )
    return steps.select("word", "spelling", "half", "at", "node", "letter", label.alias("label"), "child")


def near_words(words: DataFrame) -> DataFrame:
    """``a, b`` for every two words of ``words`` that differ by one inserted, deleted or replaced letter.

    ``words`` has a column ``word``; NULL and empty words are near none, and repeated ones count once.
    Each pair comes once in either order.
    """
    steps = stored(_trie(words.where("word != ''").select("word").distinct()), "trie_steps")
    # Where a word ends below an edge, the edge names it.
    target = F.when(F.col("child").isNull(), F.col("word"))
    edges = stored(steps.select("node", "letter", "label", "child", target.alias("target")).distinct(), "trie_edges")

    def walked(moved: DataFrame) -> DataFrame:
        """States whose remaining letters agree with the edge taken: at its end, or at a word's end."""
        fits = F.when(F.col("child").isNull(), F.col("rest") == F.col("label")).otherwise(F.col("rest").startswith(F.col("label")))
        return moved.where(fits).select("word", F.substr("rest", F.length("label") + 1).alias("rest"), F.col("child").alias("node"), "target")

    # The edit: another letter in place of the next one, or before it.  Of a replaced pair only the
    # word with the smaller letter starts, and of an inserted pair the shorter one.
    start = steps.where("at >= half").select("word", "node", F.col("letter").alias("own"), _rest("spelling", F.col("at")).alias("rest"))
    edits = F.array(
        F.when((F.col("own") > 0) & (F.col("letter") > F.col("own")), F.substr("rest", F.lit(2))), F.col("rest")
    )
    other = start.join(edges, "node").where("letter > 0 AND letter != own")
    edited = other.select("word", "child", "target", F.substr("label", F.lit(2)).alias("label"), F.explode(edits).alias("rest"))
    frontier = stored(walked(edited.where("rest IS NOT NULL")), "frontier")
    found = frontier.where("node IS NULL")
    while not (alive := frontier.where("node IS NOT NULL")).isEmpty():
        states = alive.select("word", "rest", "node", F.ascii("rest").alias("letter"))
        frontier = stored(walked(states.join(edges, ["node", "letter"])), "frontier")
        found = found.unionByName(frontier.where("node IS NULL"))
    # Nodes are known by a hash, so a pair is confirmed on its letters.
    pairs = found.where(F.levenshtein("word", "target") == 1).select(F.col("word").alias("a"), F.col("target").alias("b"))
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def group_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """Trace each word to the common spelling that it is likely a slip of.

    ``words`` holds ``word, n``, one row a word.  A word's ``form`` is its most frequent near word
    (of equals the first in code-point order) if that is at least ``factor`` times as frequent,
    else NULL.  ``root`` follows forms to the last one.  Returns ``word, form, root, n, n_near,
    form_n`` for every word; one without near words has ``n_near`` 0 and is its own root.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    near = near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("rank"), F.col("b").alias("form"))).alias("best")
    )
    form_n = -F.col("best.rank")
    clear = form_n >= factor * F.col("n")
    traced = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, F.col("best.form")).alias("form"), F.when(clear, form_n).alias("form_n"),
    )
    traced = stored(traced.withColumn("root", F.coalesce("form", "word")), "forms")
    # Each form is more frequent than the word before, so the chains end; every round doubles the stretch followed.
    links = traced.where("form IS NOT NULL").select("word", "root")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    roots = links.select("word", F.col("root").alias("last"))
    return traced.join(roots, "word", "left").select("word", "form", F.coalesce("last", "root").alias("root"), "n", "n_near", "form_n")
