"""Similar documents against all pairs of made-up texts, compared one by one."""

import random

import numpy as np
import pytest

from tablemove.llm import setjoin
from tablemove.llm.setjoin import Similarity, folded, index_rows, ngram_set, similar_documents, sketch, without_similar


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    texts = [None, "", " \n", "One", "one", "two words", "TWO  words", "one two\tthree four five"]
    for n in (6, 12, 30, 80, 200, 700):
        for _ in range(6):
            base = text(n)
            texts.append(" ".join(base))
            for _ in range(4):
                copy = list(base)
                for _ in range(rng.randint(0, 1 + n // 40)):
                    copy[rng.randrange(len(copy))] = rng.choice(words)
                texts.append(" ".join(copy[: len(copy) - rng.randint(0, n // 12)]))
    return texts


def brute_force(texts, n, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i: i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = sorted((label[i], label[j]), reverse=True)
                label = [new if x == old else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, n, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, candidates int")
    found = {r.doc_id: (r.n_grams, r.component_id) for r in similar_documents(docs, n=n, percent=percent).collect()}
    assert found == brute_force(texts, n, percent)


def test_similar_sets_share_an_index_row():
    rng = np.random.default_rng(1)
    for percent in (80, 85):
        similarity = Similarity(percent)
        for size in [*range(1, 60), 100, 333, 2000]:
            for _ in range(5):
                a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
                most = similarity.distance(size, size)
                out = rng.integers(0, most + 1)
                b = np.unique(np.concatenate([a[rng.permutation(size)[out:]], rng.integers(0, 2**64, most - out, dtype=np.uint64)]))
                if len(b) and similarity.holds(len(np.intersect1d(a, b)), len(a), len(b)):
                    (rows_a, room), (rows_b, _) = index_rows(a, similarity), index_rows(b, similarity)
                    shared = np.intersect1d(rows_a, rows_b)
                    sure = (shared & np.uint64(63)) == 63
                    assert sure.any() or any((shared & np.uint64(63) == band).sum() > left for band, left in room)


def test_keeps_one_of_each_group(spark):
    docs = spark.createDataFrame([(2, "a b c d e f"), (1, "a b c d e f"), (3, None), (None, "x"), (4, "other")], "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in without_similar(docs).collect()) == [0, 1, 3, 4]
    assert without_similar(docs.limit(0)).count() == 0
    assert len(ngram_set(b"A b a B", 2)) == 2


def test_different_texts_under_one_id_stay(spark):
    texts = ["a b c d e f", "a b c d e f", "u v w x y z", "", None]
    docs = spark.createDataFrame([(1, t) for t in texts] + [(2, "u v w x y z")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text or "") for r in without_similar(docs).collect()) == [(1, ""), (1, "a b c d e f"), (1, "u v w x y z")]


def test_sketches_never_differ_more_than_the_sets():
    rng = np.random.default_rng(2)
    for size in (1, 5, 63, 64, 300, 5000):
        a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        b = np.unique(np.concatenate([a[size // 3:], rng.integers(0, 2**64, size // 2, dtype=np.uint64)]))
        bits = np.bitwise_count(np.bitwise_xor(*folded([sketch(a), sketch(b)]))).sum()
        assert bits <= len(np.setxor1d(a, b))


def test_a_shared_phrase_makes_no_candidates(spark, monkeypatch):
    rng = random.Random(5)
    tail = "the same eight words stand at every end"
    texts = [" ".join([*(f"w{rng.randrange(10**6)}" for _ in range(40)), tail]) for _ in range(300)]
    compared = []
    components = setjoin.components
    monkeypatch.setattr(setjoin, "components", lambda links: (compared.append(links.count()), components(links))[1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert without_similar(docs).count() == 300
    assert compared[0] == 0
