"""Near duplicates, linked embeddings and repeated passages against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tracelake.llm import minhash, suffix_dedup, vector_join
from tracelake.llm.suffix_runs import Suffix, merge_runs, write_run

DOCUMENTS = "doc_id long, text string, component_id string, ranges int"


def _lowest(ids, linked):
    """Smallest id that each id reaches."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_near_duplicates(spark):
    draw = random.Random(1)
    base = [[draw.choice("abcdefghijklm") + str(draw.randint(0, 300)) for _ in range(120)] for _ in range(4)]
    texts = [None, "", " \n", "One two", "one TWO", "x" * 200_000]
    for words in base:
        for _ in range(60):
            copy = list(words)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(120)] = "new" + str(draw.random())
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "one two", "x", 1), (3, texts[3], "x", 1)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, DOCUMENTS), percent=85).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == _lowest(range(len(texts)), pairs)
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found if r.doc_id is not None)
    assert all(r.kept == (r.component_id == r.doc_id) for r in found if r.doc_id is not None)


def test_linked_vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 16))
    vectors = [(centres[i % 6] * (1 + i % 3) + draw.normal(0, 0.16, 16)).tolist() for i in range(500)] + [centres[0].tolist()] * 40
    labels = [i % 2 for i in range(len(vectors))]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [float("nan")] * 16, centres[0][:8].tolist()]
    rows = [(i, v, k, "x") for i, (v, k) in enumerate(zip(vectors + odd, labels + [0] * len(odd)))] + [(900, vectors[0], None, "x")]
    found = {r.vec_id: r for r in vector_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, unit string"), 0.98).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    link = (units @ units.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None, :])
    np.fill_diagonal(link, False)
    low = _lowest(range(len(vectors)), np.argwhere(link).tolist())
    assert len(found) == len(rows) and link.any()
    assert all(found[i].n_links == link[i].sum() and found[i].component_id == low[i] for i in range(len(vectors)))
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(len(vectors), len(vectors) + len(odd)), 900])


def test_vectors_of_a_label_are_compared_without_many_copies(spark, monkeypatch):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(3000, 32)).astype(np.float32)
    vectors[2000:] = vectors[:1000] + draw.normal(0, 0.02, (1000, 32))
    rows = spark.createDataFrame([(i, v.tolist(), i % 2) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    sent = []
    dealt = vector_join._dealt
    monkeypatch.setattr(vector_join, "_dealt", lambda *a: sent.append(dealt(*a)) or sent[-1])
    whole = sorted(vector_join.link_vectors(rows, 0.98).collect())
    assert sent[0].count() == len(vectors)
    monkeypatch.setattr(vector_join, "BLOCK", 400)
    monkeypatch.setattr(vector_join, "SHARED", 100)
    assert sorted(vector_join.link_vectors(rows, 0.98).collect()) == whole
    assert sent[1].count() > len(vectors) and sum(r.n_links for r in whole) >= 2000


def _check_passages(spark, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def _passages():
    draw = random.Random(3)
    texts = ["".join(draw.choices("abcdef gh\n", k=draw.randint(0, 500))) for _ in range(50)]
    return texts + [None, "", "a" * 99, "a" * 100, "a" * 500, "ab" * 300, texts[3], texts[3], "x" + texts[4] + "y" + texts[5], "é" * 130 + texts[6] * 3]


def test_repeated_passages(spark):
    _check_passages(spark, _passages())


def test_the_merged_order_tells_equal_passages(monkeypatch):
    text = "".join(random.Random(6).choices("abcdefgh", k=150)).encode()
    other = text[:20].swapcase() + text[20:140] + b"!" * 10
    runs = [{"later": b""} | write_run([Suffix(t[60:], t[:60], i, 0, 0)]) for i, t in enumerate((text, other, text))]
    found = suffix_dedup._merged(100)(pa.Table.from_pylist(runs)).to_pylist()
    assert [(r["doc_id"], r["begin"], r["end"]) for r in found] == [(1, 20, 140), (2, 0, 150)]
    monkeypatch.setattr(suffix_dedup, "merge_runs", lambda runs: ((0, s) for _, s in merge_runs(runs)))
    assert suffix_dedup._merged(100)(pa.Table.from_pylist(runs)).num_rows == 0


def test_different_texts_may_share_a_doc_id(spark):
    draw = random.Random(7)
    long, short, new = ("".join(draw.choices("abcdefgh", k=k)) for k in (900, 150, 300))
    rows = [(1, long, "x", 1), (2, short, "x", 1), (2, new, "x", 1), (2, long + "!", "x", 1), (3, new, "x", 1)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in found) == [(1, 900, 0), (2, 150, 0), (2, 300, 0), (2, 901, 900), (3, 300, 300)]


def test_no_merge_takes_all_passages_of_a_common_gram(spark, monkeypatch):
    draw = random.Random(4)
    footer = "".join(draw.choices("abcdefgh ", k=300))
    texts = _passages() + ["".join(draw.choices("abcdefgh ", k=draw.randint(0, 200))) + footer[: draw.randint(90, 300)] + str(i) for i in range(200)]
    merged = suffix_dedup._merged

    def bounded(length):
        def run(rows):
            grams = Counter(s.text[:32] for _, s in merge_runs(rows.to_pylist()))
            assert max(grams.values()) < 100, "one merge holds a common gram"
            return merged(length)(rows)

        return run

    monkeypatch.setattr(suffix_dedup, "COMMON", 1000, raising=False)
    monkeypatch.setattr(suffix_dedup, "_merged", bounded)
    _check_passages(spark, texts)


def test_long_texts_are_cut_like_short_ones(spark, monkeypatch):
    text = "".join(random.Random(5).choices("abcdefgh", k=5000))
    whole = suffix_dedup.segments(text.encode(), 100)
    monkeypatch.setattr(suffix_dedup, "STRETCH", 700)
    parts = suffix_dedup.segments(text.encode(), 100)
    assert set(whole[3].tolist()) == set(parts[3].tolist())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert minhash.near_duplicates(empty).count() == 0
    assert suffix_dedup.remove_repeats(empty).count() == 0
    assert vector_join.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.98).count() == 0
