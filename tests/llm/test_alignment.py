"""Overlaps, groups and link counts against plain loops over bytes, on texts made for the test."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemove.llm import alignment
from tablemove.sources import read_table

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
TEXTS = [
    "", None, "The quick brown fox.", "The quick brown fox.", "  two  spaces\n\nand\tlines ", "Grüße an 世界 🙂", "a▁b", "<|endoftext|> is text, </s> too",
    "antidisestablishmentarianism " * 40, "0x3f9a2b\x00\x01", "ﬁ ½ é é", " ",
]


@pytest.mark.parametrize("work", [1, 2, 7, 64])
def test_overlaps_equal_a_plain_merge(work):
    rng = np.random.default_rng(work)
    for size in (1, 5, 300):
        a, b = (np.append(np.sort(rng.choice(np.arange(1, 2 * size + 1), rng.integers(0, size + 1), replace=False)), 2 * size + 1) for _ in range(2))
        expected, i, j = [], 0, 0
        while i < len(a):
            both = a[i] == b[j]
            kind = alignment.BOTH_END if both else alignment.A_ENDS if a[i] < b[j] else alignment.B_ENDS
            expected.append((i, j, kind))
            i, j = i + (kind != alignment.B_ENDS), j + (kind != alignment.A_ENDS)
        assert list(zip(*(x.tolist() for x in alignment.overlaps(a, b, work)))) == expected


def plain(rows):
    """The report by its definition, with byte-level tokens decoded by the library and every pair of tokens looked at."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    a_side, b_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_side.encode_special_tokens = True
    characters = {c: i for i, c in enumerate([*range(33, 127), *range(161, 173), *range(174, 256)])}
    alphabet = {chr(c): c for c in characters} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in characters)}
    found, counts = [], Counter()
    for doc_id, text in rows:
        a = [(i, bytes(alphabet[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = [(i, b_side.id_to_piece(i)) for i in b_side.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not text or not b"".join(p for _, p in a) == b"".join(p for _, p in b) == (" " + text).encode():
            a = b = []
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(p) for _, p in side]).tolist()
            spans.append([(i, end - len(p), end) for (i, p), end in zip(side, ends)])
        links = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]
        counts.update(links)
        groups, start = [], 0
        for end in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
            start = end
        found.append((doc_id, len(a), len(b), groups, links))
    top = Counter()
    for (_, y), n in counts.items():
        top[y] = max(top[y], n)
    return sorted(
        (doc_id, n_a, n_b, len(groups), len(links), sum(counts[link] == top[link[1]] for link in links), sum(counts[link] for link in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, n_a, n_b, groups, links in found
    )


@needs_tokenizers
@pytest.mark.parametrize("common", [0, 5, 1000])
def test_report_equals_plain_loops(spark, common):
    rows = list(enumerate(TEXTS)) + [(2, "Another text under a used id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ends", F.lit("x")).repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    found = alignment.score_links(aligned, alignment.count_links(aligned), common)
    assert sorted(map(tuple, found.collect())) == plain(rows)
    assert alignment.align_tokens(docs.limit(0), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0


@needs_tokenizers
def test_documents(spark, small):
    short = [tuple(r) for r in read_table(spark, small, "documents").where(F.length("text") < 500).select("doc_id", "text").collect()]
    known = {r[0]: r for r in plain(short)}
    found = {r.doc_id: tuple(r) for r in alignment.aligned_documents(spark, small).collect()}
    assert len(found) == read_table(spark, small, "documents").count()
    for doc_id, row in known.items():
        assert found[doc_id][:5] == row[:5] and found[doc_id][7] == row[7]
