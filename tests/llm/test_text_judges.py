"""Quality rules, language identification, quality scores and URL rules."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracelake.llm import language_id, quality_classifier, quality_rules, url_rules

SCHEMA = "doc_id long, text string, lang string, source string, distance int, kept string"
PROSE = "the quick brown fox jumps over a lazy dog while seven wizards quietly mix potions beside an old stone mill near town"
WORDS = PROSE.split()


def _prose(i):
    return " ".join(random.Random(i).choices(WORDS, k=60 + i))


# Made-up texts, some deliberately broken.
ODD = [None, "", " \n\t", "one", "a b c a b c a b c", "x\n\nx\n x\nx", "# $ % & | < > *", "é\x0bè\x0cê\r\nü", "w" * 50_000, "a b " * 30_000]


def _rows(texts, lang="en"):
    return [(i, t, lang, "s", 1, "x") for i, t in enumerate(texts)]


def _expected(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics_match_plain_python(spark):
    texts = ODD + [_prose(i) for i in range(5)]
    found = quality_rules.text_statistics(spark.createDataFrame(_rows(texts), SCHEMA)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found}
    assert got == {i: _expected(t) for i, t in enumerate(texts)}


def test_outliers_go_and_prose_stays(spark):
    junk = " ".join(w + "###" for w in _prose(3).split())
    rows = _rows([_prose(i) for i in range(40)] + [junk, "short", None])
    rows += [(50, _prose(4), None, None, 1, "x"), (0, _prose(0), "en", "s", 1, "x")]
    found = quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.kept} == {40, 41, 42}
    assert {r.doc_id for r in found if r.base_failed} == {41, 42}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality_rules.judge_quality(empty).count() == 0
    assert language_id.identify_language(empty, language_id.fit_centroids(empty)).count() == 0
    machine = quality_classifier.fit_machine(empty, spark.createDataFrame([], "doc_id long, label int"))
    assert quality_classifier.score_quality(empty, machine).count() == 0
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), []).count() == 0


def test_language_of_texts_that_were_not_learned(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang IS NOT NULL")
    model = language_id.fit_centroids(docs.where("doc_id % 3 != 0"))
    found = language_id.identify_language(docs.where("doc_id % 3 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, rejected = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert right > 0.98 and rejected < 0.01
    odd = language_id.identify_language(spark.createDataFrame(_rows([None, "", "12 !? ½ ² ① Ⅷ", "日本語のテキスト"]), SCHEMA), model).collect()
    assert [r.lang_pred for r in odd][:3] == ["und"] * 3 and all(r.rejected for r in odd)


def test_languages_that_were_not_learned_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    model = language_id.fit_centroids(docs.where("lang != 'fr' AND doc_id % 3 != 0"))
    found = language_id.identify_language(docs.where("lang = 'fr' OR doc_id % 3 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id")
    shares = {r[0]: r[1] for r in found.groupBy(F.col("lang") == "fr").agg(F.avg(F.col("rejected").cast("int"))).collect()}
    assert shares[True] > 0.95 and shares[False] < 0.02
    # Made-up strings of random letters.
    letters = ["".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz    ", k=600)) for i in range(20)]
    assert all(r.rejected for r in language_id.identify_language(spark.createDataFrame(_rows(letters), SCHEMA), model).collect())


def test_quality_of_texts_that_were_not_learned(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    machine = quality_classifier.fit_machine(docs, labels.where("doc_id % 5 != 0"))
    found = quality_classifier.score_quality(docs, machine).join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    good, bad = ([r.score for r in found if r.label == x] for x in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.98 * len(good) * len(bad)
    odd = quality_classifier.score_quality(spark.createDataFrame(_rows(ODD), SCHEMA), machine).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://A.Example.org/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/123", "example.org", "/en/123", "example.org/en/1", "block"),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://casino-win.example.net/a", "casino-win.example.net", "/a", None, "block"),
        ("http://x.net/casino", "x.net", "/casino", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_rules(spark, url, host, path, rule, verdict):
    rules = [
        url_rules.prefix_rule("allow", "org", "/"),
        url_rules.prefix_rule("block", "example.org", "/es/"),
        url_rules.prefix_rule("block", "example.org", "/en/1"),
        url_rules.word_rule("casino"),
    ]
    row = url_rules.judge_urls(spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string"), rules).first()
    assert tuple(row)[:5] == (1, host, path, rule, verdict)
