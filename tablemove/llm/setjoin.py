"""Join documents whose sets of word n-grams have a large Jaccard similarity, exactly.

Hashed n-grams form a universe that is cut into segments. Two sets of sizes a
and b that are similar enough differ in at most H = (a + b)(1 - t)/(1 + t)
n-grams, t being the threshold. So if the segments are given allowances that
add up to more than H, counted with one extra each, then some segment differs
by no more than its allowance (the pigeonhole principle). A segment with
allowance 0 is indexed by the set's n-grams in it, one with allowance 1 also by
each way to leave out one of them. How many segments of either kind a band of
set sizes gets is chosen by the number of index rows that it costs.

Every layout has a few segments more than the pigeonhole needs, so similar sets
share that many index rows more than one. A set may therefore ignore as many
rows that are crowded, as those made of a common phrase are; a set with more
crowded rows, such as one of a thousand near copies, keeps them all. Sets that
still share a row are candidates if their sketches allow it. A sketch tells of
each of many hash values whether an odd number of the set's n-grams have it, so
two sets differ in at least as many n-grams as their sketches do in bits. Every
candidate pair that could join two components is then verified on the n-grams
themselves.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.llm.components import components
from tablemove.llm.fingerprints import Substrings, mix
from tablemove.llm.neighbours import same_as_neighbours, sorted_rows
from tablemove.llm.repeats import text_key
from tablemove.sources import read_table
from tablemove.workspace import brief_shuffles, shared_dir

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_ORDER = np.uint64(0xD6E8FEB86659FD93)

#: An index row with more texts than this is crowded.
_CROWD = 8
#: The low bits of an index row name its size band; the last value marks rows that are never ignored.
_BAND = np.uint64(63)

#: N-grams that one task compares with each other at most, give or take a set.
_TILE = 1_000_000
#: Sketches that one task compares with each other at most, about.
_SKETCHES = 10_000
#: An index row with more texts than this has its sketches compared in tiles, not pair by pair.
_PAIRED = 32


def ngram_set(data, n: int) -> np.ndarray:
    """Sorted distinct fingerprints of the word n-grams; a shorter text is one n-gram, one without words has none."""
    codes = _LOWER[np.frombuffer(data, np.uint8)]
    inside = np.concatenate([[False], ~_SPACE[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    words = Substrings(codes.tobytes()).of(edges[::2], edges[1::2])
    if not len(words):
        return words
    n = min(n, len(words))
    grams = words[: len(words) - n + 1].copy()
    for i in range(1, n):
        grams = grams * _ORDER + words[i: len(words) - n + 1 + i]
    return np.unique(mix(grams))


def sketch(grams: np.ndarray) -> bytes:
    """A bit for each hash value, set if an odd number of n-grams have it; there are one to two bits for each n-gram."""
    width = max(64, 1 << len(grams).bit_length())
    counts = np.bincount((mix(grams ^ _ORDER) & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def folded(sketches: Iterable[bytes]) -> np.ndarray:
    """One row for each sketch, all as wide as the smallest: the halves of a sketch add up to one of half its width."""
    size = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, size), axis=0) for s in sketches])


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of ``percent`` or more, in whole numbers.

    ``thin`` is what an index row of two n-grams or fewer costs on top, in
    rows. A low cost makes the index smaller, but unrelated texts share more rows.
    """

    percent: int
    thin: int = 1

    def partner(self, size: int) -> int:
        """The largest set that a set of this size can be similar to."""
        return size * 100 // self.percent

    def distance(self, a: int, b: int) -> int:
        """The most n-grams that are in one of two similar sets only."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def holds(self, common, a, b):
        return 100 * common >= self.percent * (a + b - common)

    def allows(self, differing, a, b):
        """Whether sets that differ in so many n-grams at least can be similar."""
        return (100 + self.percent) * np.maximum(differing, abs(a - b)) <= (100 - self.percent) * (a + b)


@dataclass(frozen=True)
class Layout:
    """The segments of a size band; the first ``loose`` ones have allowance 1, and
    ``spare`` is how many others a set may leave out without weakening the pigeonhole."""

    low: int
    segments: int
    loose: int
    spare: int


@cache
def layouts(similarity: Similarity, longest: int) -> list[Layout]:
    """A layout for each band of sizes of the smaller set, up to ``longest``."""
    found, low = [], 1
    while low <= longest:
        top = max(low, low * 3 // 2 - 1)
        need = similarity.distance(top, similarity.partner(top)) + 1
        found.append(min((_layout(low, need, loose, similarity.thin) for loose in (0, (need + 1) // 2)), key=lambda x: x[0])[1])
        low = top + 1
    return found


def _layout(low: int, need: int, loose: int, cost: int) -> tuple[float, Layout]:
    """The cost of a layout for a set of ``low`` n-grams, and the layout.

    Index rows cost one each, and those of two n-grams or fewer more, since unrelated sets share them.
    """
    strict, spare = max(0, need - 2 * loose), 0
    if need > 1 and strict:
        for _ in range(4):  # more segments are empty more often
            empty = (strict + spare) * math.exp(-low / (strict + spare))
            spare = 1 + math.ceil(empty + 3 * math.sqrt(empty))
    segments = strict + spare + loose
    filling = low / segments
    thin = segments * math.exp(-filling) * (1 + filling + filling**2 / 2) if need > 1 else 0
    return segments + low * (loose > 0) + cost * thin, Layout(low, segments, loose, spare)


def index_rows(grams: np.ndarray, similarity: Similarity) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Fingerprints under which a set is indexed, and (band, how many crowded rows of the band it may ignore)."""
    size = len(grams)
    bands = layouts(similarity, 1 << max(10, size.bit_length()))
    band = bisect_right(bands, size, key=lambda x: x.low) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + _ORDER))])
    rows, room = [], []
    while band >= 0:
        layout = bands[band]
        walls = (np.arange(1, layout.segments) * (2.0**64 / layout.segments)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(grams, walls), [size]])
        salt = mix(np.arange(layout.segments, dtype=np.uint64) + np.uint64(layout.low << 32))
        held = sums[cuts[1:]] - sums[cuts[:-1]]
        filled = cuts[1:] > cuts[:-1]
        left = layout.spare - int((~filled[layout.loose:]).sum())
        room.append((band, left))
        if left < 0:  # n-grams in too few segments: such sets are compared with each other
            rows.append(mix(np.array([layout.low], np.uint64)) | _BAND)
        named = (mix(held + salt) & ~_BAND) | np.uint64(band)
        named[: layout.loose] |= _BAND
        filled[: layout.loose] = True
        rows.append(named[filled])
        if layout.loose:
            inner = np.repeat(np.arange(layout.loose), np.diff(cuts[: layout.loose + 1]))
            rows.append(mix(held[inner] - mix(grams[: len(inner)] + _ORDER) + salt[inner]) | _BAND)
        band -= 1
        if band < 0 or size > similarity.partner(bands[band + 1].low - 1):
            break
    return np.unique(np.concatenate(rows)), room


def _measure(n: int, similarity: Similarity):
    """Set size and sketch of every document, and how many crowded rows of each band it may ignore."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(text.as_buffer(), n) for text in batch.column("text")]
            rooms = [[{"band": band, "room": left} for band, left in index_rows(grams, similarity)[1]] if len(grams) else [] for grams in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(map(len, sets), pa.int64()), pa.array(map(sketch, sets), pa.binary()), pa.array(rooms, _ROOMS)],
                ["doc_id", "text_key", "n_grams", "sketch", "rooms"],
            )

    return run


def _index(n: int, similarity: Similarity):
    """The index rows of every text, once for each partition."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in (batch.slice(i, 500) for batch in batches for i in range(0, batch.num_rows, 500)):
            rows, keys = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text")):
                grams = ngram_set(text.as_buffer(), n) if key not in seen else ()
                if len(grams):
                    rows.append(index_rows(grams, similarity)[0])
                    keys.append(np.full(len(rows[-1]), key))
                seen.add(key)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rows).view(np.int64)), pa.array(np.concatenate(keys))], ["row", "text_key"])

    return run


_ROOMS = pa.list_(pa.struct([("band", pa.int32()), ("room", pa.int32())]))


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the index rows that another text, or another copy of the text, has too."""
    for (row, key), rows in sorted_rows(batches):
        before, after = same_as_neighbours(rows, row)
        keep = before | after
        yield pa.RecordBatch.from_arrays([pa.array(row[rows][keep]), pa.array(key[rows][keep])], ["row", "text_key"])


def _allowed(similarity: Similarity):
    """The pairs whose sketches allow them to be similar."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, size_a, size_b = (batch.column(name).to_numpy() for name in ("a", "b", "size_a", "size_b"))
            sketches = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())
            differing = np.array([np.bitwise_count(np.bitwise_xor(*folded(pair))).sum(dtype=np.int64) for pair in sketches], np.int64)
            near = similarity.allows(differing, size_a, size_b)
            yield pa.RecordBatch.from_arrays([pa.array(a[near]), pa.array(b[near])], ["a", "b"])

    return run


def _allowed_in_crowd(similarity: Similarity):
    """Walk from sketch to sketch that allows similarity, so that every component in the tile is found whole."""

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        keys, sizes, bits = tile["text_key"].to_numpy(), tile["n_grams"].to_numpy(), folded(tile["sketch"])
        left = np.arange(len(keys))
        links: list[tuple[int, int]] = []
        queue: list[int] = []
        while len(left):
            if not queue:  # a new component begins
                queue.append(int(left[0]))
                left = left[1:]
                continue
            at = queue.pop()
            near = similarity.allows(np.bitwise_count(bits[left] ^ bits[at]).sum(axis=1, dtype=np.int64), sizes[left], sizes[at])
            links += [(keys[at], keys[i]) for i in left[near]]
            queue += left[near].tolist()
            left = left[~near]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _dealt(members: DataFrame, group: str, weight, most: int) -> DataFrame:
    """Each text of a group with its tiles ``i`` and ``j``: a large group is dealt into parts, and every two parts meet in one tile."""
    parts = members.groupBy(group).agg(F.ceil(F.sum(weight) / most).cast("int").alias("parts"))
    return (
        members.join(parts, group).withColumn("part", F.pmod(F.xxhash64("text_key"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("text_key", group, F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )


def _candidates(index: DataFrame, measured: DataFrame, similarity: Similarity) -> DataFrame:
    """Links between texts that share an index row which one of them may not ignore, if their sketches allow it."""
    shared = (
        index
        .repartition("row").sortWithinPartitions("row")
        .mapInArrow(_meet, "row long, text_key long").distinct().checkpoint()
    )
    band = F.col("row").bitwiseAND(F.lit(int(_BAND))).cast("int")
    crowded = shared.where(band != int(_BAND)).groupBy("row").count().where(F.col("count") > _CROWD).select("row", F.lit(True).alias("crowded"))
    marked = shared.join(crowded, "row", "left").withColumn("band", F.when(F.col("crowded"), band))
    rooms = measured.select("text_key", F.inline("rooms")).distinct()
    ignored = marked.where("crowded").groupBy("text_key", "band").count().join(rooms, ["text_key", "band"]).where("count <= room")
    kept = marked.join(ignored.select("text_key", "band"), ["text_key", "band"], "left_anti").select("row", "text_key")
    # Near copies share many rows; one row stands for all with the same texts.
    rows = kept.groupBy("row").agg(F.count("text_key").alias("n"), F.min("text_key").alias("first"), F.sum(F.xxhash64("text_key").cast("decimal(20)")).alias("texts"))
    rows = rows.where("n > 1").groupBy("n", "first", "texts").agg(F.min("row").alias("row")).select("row", "n")
    kept = kept.join(rows, "row").checkpoint()
    sketches = measured.select("text_key", "n_grams", "sketch").dropDuplicates(["text_key"])
    few = kept.where(F.col("n") <= _PAIRED).groupBy("row").agg(F.collect_list("text_key").alias("b"))
    pairs = few.withColumn("a", F.explode("b")).select("a", F.explode("b").alias("b")).where("a < b").distinct()
    for end in "ab":
        pairs = pairs.join(sketches.toDF(end, f"size_{end}", f"sketch_{end}"), end)
    crowds = _dealt(kept.where(F.col("n") > _PAIRED), "row", F.lit(1), _SKETCHES).join(sketches, "text_key")
    return pairs.mapInArrow(_allowed(similarity), "a long, b long").union(
        crowds.groupBy("row", "i", "j").applyInPandas(_allowed_in_crowd(similarity), "a long, b long")
    )


def _verify(n: int, similarity: Similarity):
    """Walk from set to similar set, so that every component in the tile is found whole."""

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        keys = tile["text_key"].to_numpy()
        sets = [ngram_set(text, n) for text in tile["text"]]
        sizes = np.array([len(s) for s in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        marked = np.zeros(codes.max() + 1, bool)
        ends = np.cumsum(sizes)
        own = lambda i: codes[ends[i] - sizes[i]: ends[i]]
        left = np.arange(len(sets))
        pool = codes
        links: list[tuple[int, int]] = []
        queue: list[int] = []
        while len(left):
            if not queue:  # a new component begins
                queue.append(int(left[0]))
                pool, left = pool[sizes[left[0]]:], left[1:]
                continue
            at = queue.pop()
            marked[own(at)] = True
            starts = np.cumsum(sizes[left]) - sizes[left]
            common = np.add.reduceat(marked[pool], starts, dtype=np.int64)
            marked[own(at)] = False
            near = similarity.holds(common, sizes[at], sizes[left])
            if near.any():
                links += [(keys[at], keys[i]) for i in left[near]]
                queue += left[near].tolist()
                pool, left = pool[np.repeat(~near, sizes[left])], left[~near]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by chains of similar word n-gram sets.

    Words are what white space separates, with A-Z in lower case. Returns one
    row per document: ``doc_id``, ``n_grams`` (size of its set) and
    ``component_id``, the smallest id that links lead to. Documents without
    words (null and empty texts too) link with nothing. A null id takes part
    but never names a component unless all ids in it are null.
    """
    with brief_shuffles(docs.sparkSession):
        rows = _labelled(docs, id_col, text_col, n, Similarity(percent))
    linked = rows.where("n_grams > 0")
    first = linked.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return linked.join(first, "label").select("doc_id", "n_grams", "component_id").union(
        rows.where("n_grams = 0").select("doc_id", "n_grams", "doc_id")
    )


def _labelled(docs: DataFrame, id_col: str, text_col: str, n: int, similarity: Similarity) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_grams`` and ``label`` of every document; similar texts share a label."""
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), text_key(text_col).alias("text_key"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    measured = texts.mapInArrow(_measure(n, similarity), f"doc_id {id_type}, text_key long, n_grams long, sketch binary, rooms array<struct<band: int, room: int>>").checkpoint()
    # The index is much larger than what it is made for, so its rows go straight into their shuffle and are stored nowhere else.
    index = texts.select("text_key", "text").mapInArrow(_index(n, similarity), "row long, text_key long")
    groups = components(_candidates(index, measured, similarity)).withColumnRenamed("component", "candidates")
    sizes = measured.select("text_key", "n_grams").distinct()
    members = groups.join(sizes, groups["node"] == sizes["text_key"]).select("text_key", "candidates", "n_grams")
    placed = _dealt(members, "candidates", F.col("n_grams") + 100, _TILE)
    links = (
        placed.join(texts.select("text_key", "text").dropDuplicates(["text_key"]), "text_key")
        .groupBy("candidates", "i", "j").applyInPandas(_verify(n, similarity), "a long, b long")
    )
    labels = components(links)
    rows = measured.select("doc_id", "text_key", "n_grams").join(labels, measured["text_key"] == labels["node"], "left")
    return rows.select("doc_id", "text_key", "n_grams", F.coalesce("component", "text_key").alias("label"))


def without_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The documents that are first, by id, in their group of similar ones; all columns stay.

    Different texts under one id all stay, unless they are similar. Rows
    without an id all stay, since no id says which of them to keep.
    """
    with brief_shuffles(docs.sparkSession):
        rows = _labelled(docs, id_col, text_col, n, Similarity(percent))
    rows = rows.where("doc_id is not null")
    first = rows.where("n_grams > 0").groupBy("label").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*")
    kept = first.union(rows.where("n_grams = 0").select("doc_id", "text_key").distinct())
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("doc_id"), text_key(text_col).alias("text_key"))
    one_each = keyed.join(kept, ["doc_id", "text_key"], "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")
    return one_each.unionByName(docs.where(F.col(id_col).isNull()))


def similar_document_report(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return similar_documents(read_table(spark, root, "documents"), n=4, percent=85).withColumnRenamed("n_grams", "n_shingles")
