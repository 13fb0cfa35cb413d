"""Pack documents into as few training sequences of a fixed length as possible.

A grouping genetic algorithm searches for the packing. Its genes are whole
sequences, not places of single pieces: a child takes well-filled sequences
from one parent and keeps those of the other that hold none of the same pieces.
What is left over goes, longest first, where it leaves the least room.

The pieces are dealt at random into shards of bounded size. Several islands
work on each shard and pass on their best packing. The emptiest sequence of
every shard is then opened again and packed together with those of other
shards, until one shard is left.
"""

from __future__ import annotations

import math
import os
import random
import unicodedata
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemove.llm.bytelevel import as_bytes, as_piece
from tablemove.sources import read_table
from tablemove.workspace import new_area

Packing = list[tuple[int, ...]]
"""The pieces in each sequence, by their numbers in the shard."""


# ------------------------------------------------------------------ documents
# How the tokenizer splits a text without white space; line ends part the words here.
_PARTS = regex.compile(r"'(?:[stmd]|re|ve|ll)|\p{L}++|\p{N}|[^\s\p{L}\p{N}]++|\n")
_WORD_END = "</w>"
_NO_ID = 2**32 - 1


class WordIds:
    """Ids of texts from a word-end tokenizer file, which gives every word its ids whatever stands around it.

    Only new words are split, and only new parts of words are merged. The file
    numbers its pieces in the order of their merges, so they are merged in bulk
    by rank, with a zero byte as the end of a word. The ids of about ``most``
    words are kept.
    """

    def __init__(self, tokenizer_file: str, most: int = 500_000):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        pieces = {piece: i for piece, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if piece not in self.special}
        ranks = {as_bytes(piece.removesuffix(_WORD_END)) + b"\0" * piece.endswith(_WORD_END): i for piece, i in pieces.items()}
        self.ranked = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(pieces.values()) + 1, bool)
        self.ends_word[[i for piece, i in pieces.items() if piece.endswith(_WORD_END)]] = True
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, bytes] = {}
        self.parts = {"\n": array("I", [_NO_ID]).tobytes()}

    def _learn_parts(self, parts: set[str]) -> None:
        plain = [part for part in parts if "\0" not in part]
        if plain:
            ids = np.array(self.ranked.encode_ordinary("\0".join(plain) + "\0"), np.uint32)
            self.parts.update(zip(plain, _cut(ids.tobytes(), np.flatnonzero(self.ends_word[ids]) + 1)))
        for part in parts.difference(plain):
            self.parts[part] = array("I", [token.id for token in self.tokenizer.model.tokenize(as_piece(part))]).tobytes()

    def _learn_words(self, words: list[str]) -> None:
        found = _PARTS.findall("\n".join(words) + "\n")
        self._learn_parts(set(found) - self.parts.keys())
        ids = b"".join(map(self.parts.__getitem__, found))
        ends = np.flatnonzero(np.frombuffer(ids, np.uint32) == _NO_ID) + 1
        self.words.update((word, marked[:-4]) for word, marked in zip(words, _cut(ids, ends)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as unsigned little-endian 32-bit numbers."""
        if len(self.words) > self.most:
            self._forget()
        # The tokenizer lower-cases letter by letter, so a final sigma isn't special.
        split = [unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().replace("\n", " ").split(" ") for text in texts]
        new = set(chain.from_iterable(split)) - self.words.keys()
        if new:
            self._learn_words(list(new))
        found = [b"".join(map(self.words.__getitem__, words)) for words in split]
        for i, text in enumerate(texts):
            if any(token in text for token in self.special):
                found[i] = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return found


def _cut(ids: bytes, ends: np.ndarray) -> Iterator[bytes]:
    """Stretches of 32-bit ids up to each of the ``ends``."""
    places = [0, *(4 * ends).tolist()]
    return (ids[start:end] for start, end in pairwise(places))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The words that a worker process knows, kept from task to task."""
    return WordIds(tokenizer_file)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every document and ``end_id`` after them, cut only where they fill a whole sequence.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``ids`` (unsigned little-endian 32-bit
    numbers). A null text counts as empty: its only id is ``end_id``.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_file)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = [ids + end for ids in words.encode([text or "" for text in part.column(1).to_pylist()])]
                cuts = [(row, at) for row, ids in enumerate(found) for at in range(0, len(ids), width)]
                pieces = [found[row][at : at + width] for row, at in cuts]
                start = np.array([at for _, at in cuts], np.int64) // 4
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array([row for row, _ in cuts], pa.int32())), pa.array(start // capacity, pa.int32()),
                    pa.array(start), pa.array([len(ids) // 4 for ids in pieces], pa.int64()), pa.array(pieces, pa.binary()),
                ], ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, StructType([texts.schema["doc_id"], *StructType.fromDDL("piece int, start long, length long, ids binary").fields]))


# ---------------------------------------------------------------- one packing
def best_fit(packing: Packing, pieces: Iterable[int], lengths: list[int], capacity: int) -> Packing:
    """Add each piece to the fullest sequence that has room for it, or to a new one."""
    room = sorted((capacity - sum(map(lengths.__getitem__, held)), k) for k, held in enumerate(packing))
    room = room[bisect_left(room, (1,)) :]
    for piece in pieces:
        at = bisect_left(room, (lengths[piece],))
        if at < len(room):
            free, k = room.pop(at)
            packing[k] += (piece,)
        else:
            free, k = capacity, len(packing)
            packing.append((piece,))
        if free > lengths[piece]:
            insort(room, (free - lengths[piece], k))
    return packing


def cost(packing: Packing, lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences are better; of equally many, those that are full or almost empty."""
    return len(packing), -sum(sum(map(lengths.__getitem__, held)) ** 2 for held in packing)


def cross(one: Packing, other: Packing, lengths: list[int], capacity: int, rng: random.Random) -> Packing:
    """``one`` with some of the fuller sequences of ``other`` in it."""
    fill = lambda held: sum(map(lengths.__getitem__, held))
    full = sorted(other, key=fill)[len(other) // 2 :]
    injected = rng.sample(full, math.ceil(len(full) / 16))
    taken = set(chain.from_iterable(injected))
    kept = sorted((held for held in one if taken.isdisjoint(held)), key=fill)
    opened = [held for held in one if not taken.isdisjoint(held)] + kept[:2]
    displaced = [piece for held in opened for piece in held if piece not in taken]
    return best_fit(injected + kept[2:], sorted(displaced, key=lengths.__getitem__, reverse=True), lengths, capacity)


def fewest(lengths: list[int], capacity: int) -> int:
    """No packing needs fewer sequences than this.

    For every limit, pieces longer than ``capacity - limit`` stand alone but for
    pieces below the limit. Those of half a sequence or more never share one.
    """
    order = sorted(lengths, reverse=True)
    before = [0, *accumulate(order)]
    most = math.ceil(before[-1] / capacity)
    above = lambda limit: bisect_left(order, -limit, key=lambda x: -x)  # pieces longer than the limit
    halves = above(capacity // 2)
    for limit in {x for x in order if 2 * x <= capacity}:
        alone, last = above(capacity - limit), above(limit - 1)
        room = (halves - alone) * capacity - (before[halves] - before[alone])
        most = max(most, halves + math.ceil(max(0, before[last] - before[halves] - room) / capacity))
    return max(most, halves)


def evolve(population: list[Packing], lengths: list[int], capacity: int, size: int, children: int, rng: random.Random) -> list[Packing]:
    """The population after ``children`` crossings, best first; it ends early when no packing can be better."""
    longest = sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True)
    goal = fewest(lengths, capacity)
    ranked = sorted(((cost(p, lengths), p) for p in population or [best_fit([], longest, lengths, capacity)]), key=lambda x: x[0])
    while len(ranked) < size and ranked[0][0][0] > goal:
        shuffled = sorted(longest, key=lambda piece: lengths[piece] * rng.uniform(0.8, 1), reverse=True)
        packing = best_fit([], shuffled, lengths, capacity)
        insort(ranked, (cost(packing, lengths), packing), key=lambda x: x[0])
    for _ in range(children):
        if ranked[0][0][0] <= goal:
            break
        (_, one), (_, other) = rng.sample(ranked, 2)
        child = cross(one, other, lengths, capacity, rng)
        insort(ranked, (cost(child, lengths), child), key=lambda x: x[0])
        ranked.pop()
    return [packing for _, packing in ranked[:size]]


# ------------------------------------------------------------------- islands
def _numbers(packing: Packing, count: int) -> list[int]:
    """The sequence of every piece."""
    found = [0] * count
    for k, held in enumerate(packing):
        for piece in held:
            found[piece] = k
    return found


def _sequences(numbers: list[int]) -> Packing:
    held: list[list[int]] = [[] for _ in range(max(numbers) + 1)]
    for piece, k in enumerate(numbers):
        held[k].append(piece)
    return [tuple(pieces) for pieces in held]


_STATE = "shard long, island int, lengths array<int>, population array<array<int>>"
_BEST = "shard long, sequences int, spread long, places array<struct<first: int, offset: long, loosest: boolean>>"


def _season(state: DataFrame, capacity: int, islands: int, size: int, children: int, season: int) -> DataFrame:
    """Let every island evolve; its best packing also goes to the next island of the shard."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            rng = random.Random(f"{season} {row['shard']} {row['island']}")
            found = evolve([_sequences(p) for p in row["population"]], row["lengths"], capacity, size, children, rng)
            kept = [_numbers(packing, len(row["lengths"])) for packing in found]
            rows = [row | {"population": kept}]
            if islands > 1:
                rows.append(row | {"island": (row["island"] + 1) % islands, "lengths": None, "population": kept[:1]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("shard", pa.int64()), ("island", pa.int32()), ("lengths", pa.list_(pa.int32())), ("population", pa.list_(pa.list_(pa.int32())))])
    return state.mapInArrow(run, _STATE)


def _best_places(state: DataFrame) -> DataFrame:
    """Each island's best packing: for every piece the first piece of its sequence, its offset, and if that sequence is the emptiest."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            lengths = row["lengths"]
            packing = min(map(_sequences, row["population"]), key=lambda p: cost(p, lengths))
            loosest = min(packing, key=lambda held: sum(map(lengths.__getitem__, held)))
            places: list[dict] = [{}] * len(lengths)
            for held in packing:
                for piece, offset in zip(held, accumulate(map(lengths.__getitem__, held), initial=0)):
                    places[piece] = {"first": held[0], "offset": offset, "loosest": held is loosest}
            sequences, spread = cost(packing, lengths)
            yield pa.RecordBatch.from_pylist([{"shard": row["shard"], "sequences": sequences, "spread": spread, "places": places}], schema)

    place = pa.struct([("first", pa.int32()), ("offset", pa.int64()), ("loosest", pa.bool_())])
    schema = pa.schema([("shard", pa.int64()), ("sequences", pa.int32()), ("spread", pa.int64()), ("places", pa.list_(place))])
    return state.mapInArrow(run, _BEST)


def pack(pieces: DataFrame, capacity: int = 2048, islands: int = 2, seasons: int = 2, size: int = 6, children: int = 10) -> DataFrame:
    """Give each piece (``item``, a unique long, and ``length`` from 1 to ``capacity``) a ``sequence_id`` and its ``offset`` there.

    A shard holds about twice as many pieces as ids fit into a sequence, so it
    always has several sequences, and opening one of them leaves fewer pieces
    for every further level. The work per piece doesn't depend on their number.
    """
    spark = pieces.sparkSession
    area = new_area(spark, "packing")
    left, levels = pieces.select("item", F.col("length").cast("int").alias("length")), []
    while True:
        shards = max(1, left.count() // (2 * capacity))
        path = f"{area}/{len(levels)}"
        shard = F.pmod(F.xxhash64("item", F.lit(len(levels))), F.lit(shards)).alias("shard")
        left.groupBy(shard).agg(F.sort_array(F.collect_list(F.struct("length", "item"))).alias("pieces")).write.parquet(f"{path}/shards")
        held = spark.read.parquet(f"{path}/shards")
        # A number of tasks that adaptive execution keeps: the rows are small, the work on each is not.
        tasks = min(shards * islands, 20_000)
        state = held.select(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), F.col("pieces.length").alias("lengths"), F.array().cast("array<array<int>>").alias("population")
        ).repartition(tasks, "shard", "island")
        for season in range(seasons):
            moved = _season(state, capacity, islands, size, children, season).repartition(tasks, "shard", "island")
            state = moved.groupBy("shard", "island").agg(F.max("lengths").alias("lengths"), F.flatten(F.collect_list("population")).alias("population"))
        best = _best_places(state).groupBy("shard").agg(F.min_by("places", F.struct("sequences", "spread")).alias("places"))
        placed = held.join(best, "shard").select("pieces", F.explode(F.arrays_zip("pieces", "places")).alias("p"))
        placed.select(
            "p.pieces.item", "p.pieces.length", F.get("pieces", F.col("p.places.first"))["item"].alias("sequence_id"), "p.places.offset", "p.places.loosest"
        ).write.parquet(f"{path}/placed")
        level = spark.read.parquet(f"{path}/placed")
        levels.append(level if shards == 1 else level.where("NOT loosest"))
        if shards == 1:
            break
        left = level.where("loosest").select("item", "length")
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found.select("item", "sequence_id", "offset")


def stored_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of ``cut_documents``, written once, with a number ``item`` for each."""
    path = f"{new_area(docs.sparkSession, 'pieces')}/pieces"
    cut_documents(docs, tokenizer_file, capacity, end_id).withColumn("item", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its ``ids``, ``sequence_id`` and ``offset``.

    Joined by offset, the pieces of a sequence are one training example.
    Repeated rows and ids are packed like any others.
    """
    pieces = stored_pieces(docs, tokenizer_file, capacity, end_id)
    return pieces.join(pack(pieces, capacity), "item").drop("item")


def default_tokenizer() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands, with a checksum of its ids."""
    pieces = stored_pieces(read_table(spark, root, "documents"), default_tokenizer())
    summed = pieces.select("item", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return summed.join(pack(pieces), "item").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
