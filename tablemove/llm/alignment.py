"""Align the tokens of two tokenizers by the bytes they cover, and count which tokens meet.

The token ends of both sides are merged along merge paths: a binary search on
each diagonal of the merge finds where a piece begins, so all pieces hold the
same number of ends and are merged independently, whatever the documents'
lengths. Every piece gives the overlaps between its ends. Where tokens of both
sides end together, a group is closed; groups that run over the end of a piece
are put together by counting the closed ones before it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemove.llm.bytelevel import as_bytes
from tablemove.operators.transfer import _session_conf
from tablemove.sources import read_table
from tablemove.workspace import new_area

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3
"""How an overlap ends: with a token of one side only, or with tokens of both."""

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # the split of byte-level tokenizers
_B_IDS = 2**31
#: A document has thousands of ids, so the usual number of rows would make batches of 100 MB on both sides.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


# ---------------------------------------------------------------------- merge
def overlaps(a: np.ndarray, b: np.ndarray, work: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlaps of two rows of tokens that cover the same bytes, given by their rising ends.

    Returns the token of ``a``, the token of ``b`` and how the overlap ends, in
    order. ``work`` is the number of ends in a piece.
    """
    total = len(a) + len(b)
    diagonal = np.arange(0, total, work)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - 1 - middle, 0, len(b) - 1)]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    # All pieces take one step at a time, side by side. Behind the last end, each side stands still.
    last = np.full(work + 1, np.iinfo(np.int64).max)
    a, b = np.concatenate([a, last]), np.concatenate([b, last])
    i, j = low, diagonal - low
    end = np.maximum(np.where(i > 0, a[i - 1], 0), np.where(j > 0, b[j - 1], 0))
    shape = (len(diagonal), work)
    in_a, in_b, kind = np.empty(shape, np.int64), np.empty(shape, np.int64), np.zeros(shape, np.int8)
    for step in range(work):
        next_a, next_b = a[i], b[j]
        in_a[:, step], in_b[:, step] = i, j
        from_a = next_a <= next_b
        reached = np.where(from_a, next_a, next_b)
        kind[:, step] = np.where(reached > end, np.where(next_a == next_b, BOTH_END, np.where(from_a, A_ENDS, B_ENDS)), 0)
        end, i, j = reached, i + from_a, j + ~from_a
    kind = kind.ravel()[:total]
    found = np.flatnonzero(kind)
    return in_a.ravel()[found], in_b.ravel()[found], kind[found]


# ----------------------------------------------------------------- tokenizers
class Tokenizers:
    """A byte-level tokenizer file (``a``) and a SentencePiece model (``b``), and the bytes of their tokens."""

    def __init__(self, a_file: str, b_file: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # The file numbers its pieces in the order of their merges, so they can be merged by rank.
        vocabulary = Tokenizer.from_file(a_file)
        special = {token.content for token in vocabulary.get_added_tokens_decoder().values()}
        ranks = {as_bytes(piece): i for piece, i in vocabulary.get_vocab(with_added_tokens=False).items() if piece not in special}
        self.a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=b_file)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for spelled, i in ranks.items():
            self.a_bytes[i] = spelled
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self.b))
        ]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, spelled))) for spelled in (self.a_bytes, self.b_bytes))

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides for a text with a space before it; none if either doesn't spell exactly that."""
        whole = " " + text
        a, b = self.a.encode_ordinary(whole), self.b.encode(text)
        spelled = whole.encode()
        if not text or b"".join(map(self.a_bytes.__getitem__, a)) != spelled or b"".join(map(self.b_bytes.__getitem__, b)) != spelled:
            a = b = []
        return np.array(a, np.int64), np.array(b, np.int64)


@lru_cache(maxsize=1)
def tokenizers(a_file: str, b_file: str) -> Tokenizers:
    """Loaded once per worker process."""
    return Tokenizers(a_file, b_file)


def _slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that the arrays over all their tokens stay small."""
    return (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows))


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(np.int32)))


def align_tokens(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the ids ``a_ids`` and ``b_ids``, and ``ends``.

    ``ends`` holds one byte per overlap of an A and a B token, in order: 1 if
    only the A token ends with it, 2 if only the B token does, 3 if both do,
    which also closes a group. Nothing else is needed to tell which tokens
    overlap. Texts that are null or empty, or that a tokenizer changes, have no
    tokens.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(a_file, b_file)
        for part in _slices(batches, 250):
            found = [both.tokens(text or "") for text in part.column(1).to_pylist()]
            a, b = [a for a, _ in found], [b for _, b in found]
            # Both sides cover the same bytes, so the documents can be merged as one long text.
            a_ends, b_ends = np.cumsum(both.a_sizes[np.concatenate(a)]), np.cumsum(both.b_sizes[np.concatenate(b)])
            ends, stops = [b""] * len(found), np.zeros(len(found), np.int64)
            if len(a_ends):
                in_a, _, kind = overlaps(a_ends, b_ends)
                stops = np.searchsorted(in_a, np.cumsum([len(x) for x in a]))
                spelled = kind.astype(np.uint8).tobytes()
                ends = [spelled[start:stop] for start, stop in zip([0, *stops[:-1]], stops)]
            yield pa.RecordBatch.from_arrays([part.column(0), _lists(a), _lists(b), pa.array(ends, pa.binary())], ["doc_id", "a_ids", "b_ids", "ends"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, StructType([texts.schema["doc_id"], *StructType.fromDDL("a_ids array<int>, b_ids array<int>, ends binary").fields]))


# ---------------------------------------------------------------------- links
def _linked(a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For every overlap its two ids as one number."""
    in_a, in_b = np.cumsum(ends != B_ENDS) - (ends != B_ENDS), np.cumsum(ends != A_ENDS) - (ends != A_ENDS)
    return a[in_a].astype(np.int64) * _B_IDS + b[in_b]


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The batch's ids and ends, each as one row of numbers, and the number of overlaps in each document."""
    ends = batch.column("ends")
    sizes = pc.binary_length(ends).to_numpy(zero_copy_only=False).astype(np.int64)
    return batch.column("a_ids").flatten().to_numpy(), batch.column("b_ids").flatten().to_numpy(), np.frombuffer(b"".join(ends.to_pylist()), np.uint8), sizes


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each A id (``a``) overlaps each B id (``b``) in all documents: ``n``; and if no A id overlaps that B id more often: ``best``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 1000):
            a, b, ends, _ = _columns(batch)
            pairs, n = np.unique(_linked(a, b, ends), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counts = aligned.select("a_ids", "b_ids", "ends").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    ids = counts.select("pair", F.expr(f"pair div {_B_IDS}").cast("int").alias("a"), (F.col("pair") % _B_IDS).cast("int").alias("b"), "n")
    # A B id meets at most as many A ids as there are in the vocabulary.
    return ids.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def _group_text(a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> bytes:
    """The groups as ``a1,a2|b1;a3|b2,b3``."""
    groups = []
    a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
    closed = np.flatnonzero(ends == BOTH_END)
    a_stops, b_stops = np.cumsum(ends != B_ENDS)[closed].tolist(), np.cumsum(ends != A_ENDS)[closed].tolist()
    i = j = 0
    for a_stop, b_stop in zip(a_stops, b_stops):
        groups.append(f"{','.join(a_text[i:a_stop])}|{','.join(b_text[j:b_stop])}")
        i, j = a_stop, b_stop
    return ";".join(groups).encode()


def score_links(aligned: DataFrame, counts: DataFrame, common: int = 200_000) -> DataFrame:
    """Per document the numbers of tokens, groups and links, how many links are the best of their B id, the sum of their counts, and a checksum of the groups.

    The ``common`` most frequent pairs go to every task. The links of all other
    pairs are joined with their counts.
    """
    spark = aligned.sparkSession
    area = new_area(spark, "links")
    top = counts.orderBy(F.desc("n"), "pair").limit(common).select("pair", "n", "best").toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast(tuple(np.append(top[name].to_numpy(), end) for name, end in (("pair", np.iinfo(np.int64).max), ("n", 0), ("best", False))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in _slices(batches, 250):
            a, b, ends, sizes = _columns(batch)
            linked = _linked(a, b, ends)
            at = np.searchsorted(pairs, linked)
            found = pairs[at] == linked
            stops = np.cumsum(sizes)
            total = lambda x: np.diff(np.append(0, np.cumsum(x, dtype=np.int64)[stops - 1] * (stops > 0))) if len(x) else np.zeros(len(sizes), np.int64)
            n_a, n_b = total(ends != B_ENDS), total(ends != A_ENDS)
            a_stops, b_stops = np.cumsum(n_a), np.cumsum(n_b)
            texts = (_group_text(a[i - p : i], b[j - q : j], ends[k - size : k]) for i, p, j, q, k, size in zip(a_stops, n_a, b_stops, n_b, stops, sizes))
            rare = np.flatnonzero(~found)
            cuts = np.searchsorted(rare, np.append(0, stops)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(total(ends == BOTH_END)), pa.array(sizes),
                pa.array(total(best[at] & found)), pa.array(total(n[at] * found)), pa.ListArray.from_arrays(pa.array(cuts), pa.array(linked[rare])),
                pa.array([hashlib.sha256(text).hexdigest() if text else "" for text in texts]),
            ], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "rare", "groups_sha256"])

    fields = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, rare array<long>, groups_sha256 string"
    rows = aligned.mapInArrow(run, StructType([aligned.schema["doc_id"], *StructType.fromDDL(fields).fields]))
    with _session_conf(spark, _SMALL_BATCHES):
        rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{area}/scored")
    scored = spark.read.parquet(f"{area}/scored")
    others = scored.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").count().join(counts, "pair")
    more = others.groupBy("row").agg(F.sum(F.col("count") * F.col("n")).alias("more_sum"), F.sum(F.when(F.col("best"), F.col("count")).otherwise(0)).alias("more_best"))
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(more, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", added("n_best", "more_best"), added("count_sum", "more_sum"), "groups_sha256"
    )


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public vocabularies meet in every document."""
    area = new_area(spark, "alignment")
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    with _session_conf(spark, _SMALL_BATCHES):
        aligned.write.option("compression", "zstd").parquet(f"{area}/tokens")
        aligned = spark.read.parquet(f"{area}/tokens")
        count_links(aligned).write.parquet(f"{area}/counts")
    return score_links(aligned, spark.read.parquet(f"{area}/counts"))
