"""Conversation repair, order-sensitive fingerprints and spelling variants on small rows, odd ones included."""

import random

from tracelake.llm import conversation_repair as repair
from tracelake.llm import order_minhash, spelling_variants

TURNS = "conv_id long, turn long, role string, text string, audit string, signature string"


def _repaired(spark, rows):
    # Chat turns are made up for the test.
    rows = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    return {r.conv_id: r for r in repair.repair_conversations(rows).collect()}


def test_conversations_that_need_no_repair(spark):
    found = _repaired(spark, [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (2, 5, "user", "Ok?"), (2, 6, "assistant", "Yes. \n")])
    assert (found[1].cost, found[1].audit, found[1].gaps, found[1].illegal) == (0, "KKK", 0, 0)
    assert [tuple(t) for t in found[2].repaired] == [("user", "Ok?"), ("assistant", "Yes. \n")]


def test_faults_and_edits(spark):
    found = _repaired(spark, [
        (1, None, "user", "First?"), (1, 1, "user", "First?"), (1, 4, "assistant", None), (1, 4, "assistant", "No end"),  # repeated, blank, unfinished
        (2, 0, "assistant", " \t"), (3, 0, None, "Who?"), (None, None, None, None), (4, 1, "tool", "3."), (4, 2, "tool", "3."),
    ])
    one = found[1]
    assert (one.blank, one.duplicate, one.truncated, one.gaps, one.illegal, one.cost, one.audit) == (1, 1, 1, 2, 2, 11, "KDDK")
    assert (found[2].audit, found[2].repaired, found[2].cost) == ("D", [], 4)
    assert (found[3].audit, found[3].cost) == ("D", 4)
    assert found[None].audit == "D"
    assert (found[4].duplicate, found[4].audit) == (1, "DD")


def test_no_conversations(spark):
    assert _repaired(spark, []) == {}


def test_a_long_conversation(spark):
    turns = [(7, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(20_000) if i != 101]
    found = _repaired(spark, turns)[7]
    assert (found.gaps, found.cost, len(found.repaired)) == (1, 3, 20_000)
    assert found.audit == "K" * 101 + "I" + "K" * 19_898


def test_endings_in_common_are_worked_out_once(monkeypatch, spark):
    made = []
    before = repair.node_before
    monkeypatch.setattr(repair, "node_before", lambda letter, rest: made.append(letter) or before(letter, rest))
    import pyarrow as pa

    signatures = sorted(["suaua", "uaua", "xaua", "ua", "dua"], key=lambda s: s[::-1])
    plans = pa.Table.from_batches(repair._planned(iter([pa.record_batch({"signature": signatures})]))).to_pylist()
    assert len(made) == len({s[i:] for s in signatures for i in range(len(s))})
    assert {p["signature"]: p["audit"] for p in plans} == {"suaua": "KKKKK", "uaua": "KKKK", "xaua": "RKKK", "ua": "KK", "dua": "DKK"}


def test_fingerprints_follow_edit_distance():
    draw = random.Random(1)
    text = "".join(draw.choices("abcdefgh ", k=4000))
    near = lambda a, b: sum(x == y for x, y in zip(*(memoryview(order_minhash.fingerprint(t)).cast("H") for t in (a, b)))) / order_minhash.DRAWS
    swapped = text[2000:] + text[:2000]
    edited = text[:1000] + "x" + text[1001:]
    assert near(text, text) == 1
    assert near(text, edited) > 0.9
    assert 0.2 < near(text, swapped) < 0.8
    assert near(text, "".join(draw.choices("abcdefgh ", k=4000))) < 0.1


def test_repeated_strings_are_numbered_in_text_order():
    places, hashes = order_minhash.numbered_strings("ab" * 50)
    assert sorted(places) == list(range(93)) and len(set(hashes.tolist())) == 93
    assert order_minhash.numbered_strings("ab")[0].tolist() == [0]


def test_fingerprints_of_odd_rows(spark):
    rows = [(1, None, "a"), (1, "", "a"), (None, "x", "b"), (2, "é" * 300_000, "c"), (2, "é" * 300_000, "c")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, other string")
    found = order_minhash.add_fingerprints(texts, {"text": "print"})
    assert found.columns == ["doc_id", "other", "print"]
    prints = {r.other: bytes(r["print"]) for r in found.collect()}
    assert len(set(prints.values())) == 3 and prints["a"] == bytes(128)
    both = order_minhash.add_fingerprints(texts.select("text", texts.text.alias("same")), {"text": "a", "same": "b"})
    assert {r[0] for r in both.select(order_minhash.likeness("a", "b")).collect()} == {1.0}
    assert order_minhash.add_fingerprints(texts.limit(0), {"text": "print"}).count() == 0


def test_near_words_against_all_pairs(spark):
    draw = random.Random(2)
    words = {"".join(draw.choices("abü", k=draw.randint(1, 7))) for _ in range(400)} | {"a" * 300, "a" * 301, "a" * 150 + "b" + "a" * 150}
    rows = [(w,) for w in words] + [(None,), ("",), ("ab",), ("ab",)]
    words.add("ab")

    def near(a, b):
        if len(a) > len(b):
            return near(b, a)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    found = spelling_variants.near_words(spark.createDataFrame(rows, "word string")).collect()
    assert sorted(map(tuple, found)) == sorted((a, b) for a in words for b in words if a != b and near(a, b))


def test_variants_of_common_words(spark):
    docs = [(1, "Colour colour COLOUR. " * 40 + "color color " * 3 + "colr", "x"), (2, None, "x"), (3, "colour", "x"), (3, "colour", "x"), (None, "", "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, n string")
    words = spelling_variants.count_words(docs, least_length=4, least_count=1)
    found = {r.word: tuple(r)[1:] for r in spelling_variants.group_variants(words).collect()}
    assert found == {"colour": (None, "colour", 122, 1, None), "color": ("colour", "colour", 6, 2, 122), "colr": ("color", "colour", 1, 1, 6)}
    assert spelling_variants.group_variants(words.limit(0)).count() == 0
