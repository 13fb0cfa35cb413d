"""Remove long passages that occur more than once anywhere in a corpus.

A passage is a run of ``size`` bytes; it is repeated if the same bytes start
at any other place. Rolling-hash triggers parse every text into phrases: the
trigger of a passage is the position of the smallest rolling hash in its first
``reach`` bytes, so equal passages have equal triggers, at the same distance,
wherever they stand. All passages of one trigger form a phrase. The dictionary
of phrases is put in order once for the whole corpus, and two facts about a
phrase follow from its neighbours in that order:

* the whole phrase stands elsewhere too, so all its passages are repeated;
* only the text after the trigger does, so the phrase lies at the edge of a
  repetition and its passages need a second look.

For the second kind alone, the suffixes that start in the phrase are put in
order as well, and equal neighbours are repeated passages. The order is that
of fingerprints, which keeps equal strings together as the alphabetical one
does. Text that occurs once, the bulk of a corpus, costs one short row for
each phrase.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.llm.fingerprints import Substrings, mix
from tablemove.llm.neighbours import same_as_neighbours, sorted_rows
from tablemove.sources import read_table
from tablemove.workspace import new_area

_GRAM = 16
_LOW = np.uint64(0xFFFFFFFF)


def phrases(substrings: Substrings, n_bytes: int, size: int, reach: int) -> tuple[np.ndarray, ...]:
    """Trigger, first and last passage start of every phrase of a text."""
    starts = n_bytes - size + 1
    if starts <= 0:
        return (np.empty(0, np.int64),) * 3
    grams = mix(substrings.windows(_GRAM))
    lowest = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= reach:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < reach:
        lowest = np.minimum(lowest[: width - reach], lowest[reach - width :])
    triggers = (lowest[:starts] & _LOW).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], triggers[1:] != triggers[:-1]]))
    return triggers[first], first, np.append(first[1:], starts) - 1


def _parse(size: int, reach: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[np.ndarray, ...]] = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_buffer()
                if data is None or data.size < size:
                    continue
                substrings = Substrings(data)
                trigger, first, last = phrases(substrings, data.size, size, reach)
                after = substrings.of(trigger, trigger + size - reach)
                whole = substrings.of(first, last + size)
                rows.append((after.view(np.int64), whole.view(np.int64), np.full(len(first), key), first.astype(np.int32), last.astype(np.int32)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["after", "whole", "text_key", "first", "last"])

    return run


def _classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the phrases that share the text after their trigger with a neighbour."""
    for (after, whole, key, first, last), rows in sorted_rows(batches):
        after_before, after_next = same_as_neighbours(rows, after)
        whole_before, whole_next = same_as_neighbours(rows, after, whole)
        keep = after_before | after_next
        repeated = (whole_before | whole_next)[keep]
        edge = ((after_before & ~whole_before) | (after_next & ~whole_next))[keep]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (key[rows][keep], first[rows][keep], last[rows][keep], repeated, edge)],
            ["text_key", "first", "last", "repeated", "edge"],
        )


def _suffixes(size: int):
    """Two fingerprints for every passage that starts in a phrase at an edge."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                first, last, _, edge = (c.to_numpy(zero_copy_only=False) for c in spans.values.flatten())
                if not edge.any():
                    continue
                at = _ranges(first[edge], last[edge])
                data = text.as_buffer()
                one, two = (Substrings(data, lane).of(at, at + size) for lane in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (one.view(np.int64), (two >> np.uint64(33)).astype(np.int32), np.full(len(at), place), at.astype(np.int32))],
                    ["one", "two", "place", "at"],
                )

    return run


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All integers of the closed ranges, each once."""
    if not len(first):
        return np.empty(0, np.int64)
    sizes = (last - first + 1).astype(np.int64)
    return np.unique(np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes))


def _repeated_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (one, two, place, at), rows in sorted_rows(batches):
        before, after = same_as_neighbours(rows, one, two)
        keep = before | after
        yield pa.RecordBatch.from_arrays([pa.array(place[rows][keep]), pa.array(at[rows][keep])], ["place", "at"])


def _cut(size: int):
    """Remove the bytes that repeated passages cover."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, spans, single in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), batch.column(3)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                first, last, repeated, _ = (c.to_numpy(zero_copy_only=False) for c in spans.values.flatten())
                single = single.values.to_numpy(zero_copy_only=False) if single.is_valid else np.empty(0, np.int32)
                change = np.bincount(np.concatenate([first[repeated], single]), minlength=len(data) + 1)
                change -= np.bincount(np.concatenate([last[repeated], single]) + size, minlength=len(data) + 1)
                gone = np.cumsum(change)[:-1] > 0
                if gone.any():
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                    kept = data[~gone].tobytes()
                    removed = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
                    out.append({"text_key": key, "removed": removed, "kept_text": kept.decode("utf-8", "ignore"), "kept_sha256": hashlib.sha256(kept).hexdigest()})
            yield pa.RecordBatch.from_pylist(out, _CUT_SCHEMA)

    return run


_CUT_SCHEMA = pa.schema([
    ("text_key", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("kept_text", pa.string()),
    ("kept_sha256", pa.string()),
])


def text_key(text_col: str = "text"):
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def repeated_passages(docs: DataFrame, text_col: str = "text", size: int = 400) -> DataFrame:
    """What to remove from each distinct text that shares ``size`` bytes with any other place.

    Returns ``text_key`` (see ``text_key()``), ``removed`` (byte ranges, first
    included, last not), ``kept_sha256`` of the other bytes and ``kept_text``, the
    same as text without characters that a cut has split.
    Null texts count as empty; texts without a repeated passage have no row.
    Every copy of a passage is removed, the first one too.
    """
    if size < 4 * _GRAM:
        raise ValueError(f"size must be {4 * _GRAM} bytes or more")
    reach = size * 2 // 5
    texts = docs.select(text_key(text_col).alias("text_key"), F.col(text_col).cast("binary").alias("text"))
    parsed = texts.mapInArrow(_parse(size, reach), "after long, whole long, text_key long, first int, last int")
    spans = (
        parsed.repartition("after").sortWithinPartitions("after", "whole")
        .mapInArrow(_classify, "text_key long, first int, last int, repeated boolean, edge boolean")
        .groupBy("text_key").agg(F.collect_set(F.struct("first", "last", "repeated", "edge")).alias("spans"))
    )
    # Read twice below. A compressed table takes much less room than a checkpoint of whole texts.
    path = f"{new_area(docs.sparkSession, 'repeats')}/marked"
    texts.dropDuplicates(["text_key"]).join(spans, "text_key").withColumn("place", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    single = (
        marked.select("place", "text", "spans").mapInArrow(_suffixes(size), "one long, two int, place long, at int")
        .repartition("one").sortWithinPartitions("one", "two")
        .mapInArrow(_repeated_suffixes, "place long, at int")
        .groupBy("place").agg(F.collect_set("at").alias("single"))
    )
    return marked.join(single, "place", "left").select("text_key", "text", "spans", "single").mapInArrow(
        _cut(size), "text_key long, removed array<struct<start: long, end: long>>, kept_text string, kept_sha256 string"
    )


def without_repeats(docs: DataFrame, text_col: str = "text", size: int = 400) -> DataFrame:
    """The same rows and columns, with every repeated passage cut out of the text.

    A character that a cut would split is dropped whole. Null texts stay null,
    and a text that consists of repeated passages becomes empty.
    """
    cuts = repeated_passages(docs, text_col, size).select("text_key", "kept_text")
    rows = docs.select(text_key(text_col).alias("text_key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    kept = F.coalesce("kept_text", F.col("row")[text_col])
    return rows.join(cuts, "text_key", "left").select(
        *(kept.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns)
    )


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how much of it stands elsewhere too (400 bytes or more) and a digest of the rest."""
    docs = read_table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    cuts = repeated_passages(docs).select(
        "text_key",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        "kept_sha256",
    )
    rows = docs.select("doc_id", text_key().alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text.cast("binary"), 256).alias("whole"))
    return rows.join(cuts, "text_key", "left").select(
        "doc_id", "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )
