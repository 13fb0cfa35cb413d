"""Packings against their definition and a lower bound; ids against the tokenizer library, on texts made for the test."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemove.llm import packing
from tablemove.sources import read_table

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
TEXTS = ["", None, " \n ", "Don't STOP, it's 2024!", "ΟΔΟΣ Σ été\x00x\x00", "a<|endoftext|>b <|ENDOFTEXT|>", "word " * 700, "世界🙂", "x" * 3000, "Don't STOP, it's 2024!"]


def sequences_of(rows, capacity):
    """Sequence lengths, after checking that every sequence is filled from 0 without a gap."""
    held = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return held


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_packing_is_whole_and_tight(spark, count):
    rng = random.Random(4)
    lengths = [rng.choice([1, rng.randint(1, 100), rng.randint(30, 60), 100]) for _ in range(count)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "item long, length long").repartition(3)
    rows = packing.pack(pieces, capacity=100, children=4).join(pieces, "item").collect()
    assert sorted(r.item for r in rows) == list(range(count))
    assert len(sequences_of(rows, 100)) <= (packing.fewest(lengths, 100) * 1.01 + 1 if count else 0)


def test_crossing_keeps_every_piece_and_improves():
    rng = random.Random(7)
    lengths = sorted(rng.randint(10, 60) for _ in range(300))
    first = packing.evolve([], lengths, 100, 6, 0, rng)
    later = packing.evolve(first, lengths, 100, 6, 60, rng)
    assert sorted(piece for held in later[0] for piece in held) == list(range(300))
    assert packing.cost(later[0], lengths) <= packing.cost(first[0], lengths)
    assert len(later[0]) >= packing.fewest(lengths, 100)


def test_no_packing_beats_the_bound():
    rng = random.Random(1)

    def fewest_by_trial(lengths, bins=()):
        if not lengths:
            return len(bins)
        options = {b: i for i, b in enumerate(bins) if b + lengths[0] <= 10}
        tried = [fewest_by_trial(lengths[1:], bins[:i] + (bins[i] + lengths[0],) + bins[i + 1 :]) for i in options.values()]
        return min([*tried, fewest_by_trial(lengths[1:], (*bins, lengths[0]))])

    for _ in range(60):
        lengths = [rng.randint(1, 10) for _ in range(7)]
        assert packing.fewest(lengths, 10) <= fewest_by_trial(lengths)


@needs_tokenizer
def test_ids_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(packing.default_tokenizer())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "again", "x")], "doc_id long, text string, ids string").repartition(3)
    rows = packing.pack_documents(docs, packing.default_tokenizer(), capacity=256).collect()
    assert len(sequences_of(rows, 256)) <= sum(r.length for r in rows) // 256 + 2
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.length == len(r.ids) // 4 and r.start == 256 * r.piece
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert all(found[i] == plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS) if i != 3)


@needs_tokenizer
def test_documents(spark, small):
    rows = packing.packed_documents(spark, small).collect()
    assert len({(r.doc_id, r.piece) for r in rows}) == len(rows)
    assert len(sequences_of(rows, 2048)) <= packing.fewest([r.length for r in rows], 2048) + 1
    text = read_table(spark, small, "documents").where(F.col("doc_id") == rows[0].doc_id).first().text
    ids = packing.word_ids(packing.default_tokenizer()).encode([text or ""])[0] + bytes(4)
    assert zlib.crc32(ids[4 * rows[0].start : 4 * (rows[0].start + rows[0].length)]) == rows[0].ids_crc32
