"""Repeated passages against a brute-force count of every passage, on small made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from tablemove.llm.repeats import repeated_passages, text_key, without_repeats

SIZE = 70


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared, other = text(40), text(25)
    texts = [None, "", "short", "a" * 500, "a" * 90 + text(20), "ab" * 200, shared, shared, text(900)]
    for _ in range(12):
        cut = rng.randint(0, 60)
        texts.append(text(rng.randint(0, 30)) + shared[cut: cut + rng.randint(60, 160)] + text(rng.randint(0, 30)))
        texts.append(text(5) + other + text(5) + other[10:] + text(9))
    return texts


def brute_force(texts, size):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i: i + size] for d in data for i in range(len(d) - size + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if count[d[i: i + size]] > 1:
                gone[i: i + size] = b"\1" * size
        yield bytes(b for b, g in zip(d, gone) if not g), gone.count(1)


def test_equals_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = {r.text_key: r for r in repeated_passages(docs, size=SIZE).collect()}
    keys = {r.doc_id: r.k for r in docs.select("doc_id", text_key().alias("k")).collect()}
    cut = {r.doc_id: r for r in without_repeats(docs, size=SIZE).collect()}
    removed = 0
    for i, (kept, n) in enumerate(brute_force(texts, SIZE)):
        row = found.get(keys[i])
        removed += n
        assert (row.kept_sha256 if row else hashlib.sha256((texts[i] or "").encode()).hexdigest()) == hashlib.sha256(kept).hexdigest(), i
        assert (sum(r.end - r.start for r in row.removed) if row else 0) == n
        assert cut[i].text == (None if texts[i] is None else kept.decode(errors="ignore"))
        assert cut[i].kept == "x"
    assert removed > 3000


def test_empty_table_and_short_sizes(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(docs).count() == 0
    with pytest.raises(ValueError):
        repeated_passages(docs, size=20)
