"""The mix of small made-up sources: exact shares at every slot, and every document once."""

from collections import Counter

import pytest

from tablemove.llm.mixing import damped_weights, mix_sources, mixed_corpus, period_slots


@pytest.mark.parametrize("shares", [{"a": 1}, {"a": 4, "b": 2, "c": 2}, {"a": 7, "b": 5, None: 3, "d": 1, "e": 1}, {"a": 11, "b": 11, "c": 11, "d": 2}])
def test_deviation_is_less_than_a_block(spark, shares):
    period = sum(shares.values())
    rows = sorted(period_slots(spark.createDataFrame(list(shares.items()), "source string, weight long")).collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(period))
    had = Counter()
    for slot, row in enumerate(rows, 1):
        assert row.block == had[row.source]
        had[row.source] += 1
        for source, weight in shares.items():
            assert abs(had[source] - slot * weight / period) < 1
    assert had == shares


def test_every_document_once(spark):
    docs = [(i, "a" if i % 3 else None if i % 2 else "b", i) for i in range(3000)] + [(None, "c", 0), (1, "a", 1)]
    docs = spark.createDataFrame(docs, "doc_id long, source string, slot int")
    weights = spark.createDataFrame([("a", 3), ("b", 1), (None, 1)], "source string, weight long")
    rows = mix_sources(docs, weights, block_rows=8).collect()
    assert Counter((r.doc_id, r.source, r.slot) for r in rows) == Counter(map(tuple, docs.collect()))
    placed = sorted((r.mix_slot, r.mix_offset, r.source) for r in rows if r.mix_slot is not None)
    assert len({p[:2] for p in placed}) == len(placed) == 3001
    first = Counter(p[2] for p in placed[:1600])
    assert abs(first["a"] - 960) <= 8 and abs(first["b"] - 320) <= 8
    assert mixed_corpus(docs, weights).count() == 3002 and mixed_corpus(docs, weights).columns == docs.columns
    assert mix_sources(docs.limit(0), damped_weights(docs.limit(0))).count() == 0
    assert {r.source: r.weight for r in damped_weights(docs, period=10).collect()} == {"a": 5, "b": 2, None: 2, "c": 1}
