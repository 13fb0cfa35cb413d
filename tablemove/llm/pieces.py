"""Split texts into the pieces of a SentencePiece model, with the N best segmentations, and join pieces again.

All ways to write a text with pieces form a lattice. A forward Viterbi pass
gives every position the best score that leads to it. A search from the end
back to the start uses these scores as its estimate of what is left. The
estimate is exact, so segmentations come out best first and no path is
followed in vain (A* search).

No piece goes on from a letter to a white space or over a line end, so a text
is a row of independent words. The forward pass also tells how much each word
would lose by its second-best way. The N best of a text can differ only in the
words that lose least, so the search is run for these.

The scores of a segmentation's pieces are added up, so they must be log
probabilities. A BPE model has none: it numbers its pieces in the order of
their merges. Its pieces are therefore scored by how often the model's own
encoding uses them in the corpus.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import batched
from operator import itemgetter
from typing import TYPE_CHECKING

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemove.sources import read_table

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

_WORDS = re.compile(r" *[^ \n]+| +|\n")
#: Words that a worker process remembers, about 200 MB. Rare words come back too, so a small memory solves them again and again.
_KNOWN_WORDS = 500_000


@dataclass
class Vocabulary:
    """A model's pieces, with spaces as spaces, and their log probabilities. ``bytes_at`` is the id of byte 0, the first of 256."""

    pieces: list[str]
    scores: list[float]
    bytes_at: int

    def __post_init__(self) -> None:
        usable = lambda i: not self.bytes_at <= i < self.bytes_at + 256 and i > 2
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if usable(i)}
        self.letters = {piece for piece in self.ids if len(piece) == 1}
        self.unknown = min(self.scores[i] for i in self.ids.values() if self.scores[i] > -1e8) - 10.0

    @cached_property
    def _finder(self) -> ahocorasick.Automaton:
        finder = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            finder.add_word(piece, (len(piece), self.scores[i], i))
        finder.make_automaton()
        return finder

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "_finder"}

    def lattice(self, word: str) -> Iterable[tuple[int, tuple[int, float, int]]]:
        """All pieces in ``word`` by the place of their last character: length, score and id. A character without a piece has id -1."""
        found = self._finder.iter(word)
        if self.letters.issuperset(word):
            return found
        return sorted([*found, *((i, (1, self.unknown, -1)) for i, letter in enumerate(word) if letter not in self.letters)], key=itemgetter(0))

    @classmethod
    def read(cls, model_file: str) -> Vocabulary:
        """The pieces with the model's own scores; for a BPE model, see ``weighted``."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i).replace("▁", " ") for i in range(len(model))]
        if any(" " in piece.lstrip(" ") or "\n" in piece for piece in pieces):
            raise ValueError("the model has pieces that run over the end of a word")
        return cls(pieces, [model.get_score(i) for i in range(len(model))], model.piece_to_id("<0x00>"))

    def weighted(self, counts: Iterable[int]) -> Vocabulary:
        """The same pieces, scored by the logarithm of their share in ``counts``; a piece never seen counts as half a one."""
        seen = np.fromiter(counts, float, len(self.pieces)) + 0.5
        return Vocabulary(self.pieces, np.log(seen / seen.sum()).tolist(), self.bytes_at)

    def first(self, word: str) -> tuple[float, tuple[int, ...], float]:
        """The best segmentation's score and ids, and how much worse the second best scores."""
        size = len(word)
        top, second = [0.0] + [-np.inf] * size, [-np.inf] * (size + 1)
        back: list[tuple[int, int]] = [(0, 0)] * (size + 1)
        for end, (length, score, piece) in self.lattice(word):
            end += 1
            start = end - length
            total = top[start] + score
            if total > top[end]:
                second[end] = max(top[end], second[start] + score)
                top[end] = total
                back[end] = (start, piece)
            elif total > second[end]:
                second[end] = total
        ids: list[int] = []
        end = size
        while end:
            start, piece = back[end]
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self.bytes_at + b for b in reversed(word[start].encode("utf-8", "replace"))]
            end = start
        return top[size], tuple(reversed(ids)), top[size] - second[size]

    @lru_cache(maxsize=1)
    def remembered(self):
        """``first`` with ids as packed 32-bit integers. A worker process keeps the answers from task to task."""

        @lru_cache(maxsize=_KNOWN_WORDS)
        def solve(word: str) -> tuple[bytes, float, float]:
            score, ids, loss = self.first(word)
            return array("i", ids).tobytes(), score, loss

        return solve

    def best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The word's ``n`` best segmentations as (score, ids), best first. Characters without a piece become bytes."""
        size = len(word)
        forward = [0.0] + [-np.inf] * size
        steps: list[list[tuple[int, float, int]]] = [[] for _ in range(size + 1)]
        for end, (length, score, piece) in self.lattice(word):
            end += 1
            start = end - length
            if forward[start] > -np.inf:
                steps[end].append((start, score, piece))
                forward[end] = max(forward[end], forward[start] + score)
        found = []
        heap = [(-forward[size], size, 0.0, ())]
        while heap and len(found) < n:
            total, end, behind, path = heapq.heappop(heap)
            if not end:
                found.append((-total, self._spelled(word, path)))
                continue
            for start, score, piece in steps[end]:
                heapq.heappush(heap, (-(forward[start] + score + behind), start, score + behind, ((piece, start), path)))
        return found

    def _spelled(self, word: str, path: tuple) -> tuple[int, ...]:
        ids = []
        while path:
            (piece, start), path = path
            ids += [piece] if piece >= 0 else [self.bytes_at + b for b in word[start].encode("utf-8", "replace")]
        return tuple(ids)

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the ids spell, without the space that encoding puts first."""
        text = b"".join(map(self._spellings().__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text

    @lru_cache(maxsize=1)
    def _spellings(self) -> list[bytes]:
        return [bytes([i - self.bytes_at]) if 0 <= i - self.bytes_at < 256 else piece.encode() if i > 2 else b"" for i, piece in enumerate(self.pieces)]

    __hash__ = object.__hash__


def n_best(words: list[list[tuple[float, tuple[int, ...]]]], n: int) -> list[tuple[float, tuple[tuple[int, int], ...]]]:
    """The ``n`` best choices over all words, as (loss against the best, ((word, choice), ...)) with first choices left out."""
    # Only the n - 1 smallest losses of single words can have a part in the n best.
    options = heapq.nsmallest(n - 1, ((w[0][0] - c[0], i, j) for i, w in enumerate(words) if len(w) > 1 for j, c in enumerate(w[1:], 1)))
    found: list[tuple[float, tuple[tuple[int, int], ...]]] = []
    heap: list[tuple[float, int, tuple[tuple[int, int], ...]]] = [(0.0, 0, ())]
    while heap and len(found) < n:
        loss, after, chosen = heapq.heappop(heap)
        found.append((loss, chosen))
        for k in range(after, len(options)):
            more, word, choice = options[k]
            if all(word != w for w, _ in chosen):
                heapq.heappush(heap, (loss + more, k + 1, (*chosen, (word, choice))))
    return found


def pieces_of_words(model: SentencePieceProcessor, words: Counter[str]) -> np.ndarray:
    """How often the model uses each piece, by id, in texts that hold each of the ``words`` so many times.

    Words are encoded once each, many at a time with a line end before each one.
    """
    line_end = model.piece_to_id("<0x0A>")
    seen = np.zeros(len(model), np.int64)
    seen[line_end] = words.pop("\n", 0)
    for some in batched(words.items(), 1000):
        ids = model.encode_as_numpy("".join(["\n" + word for word, _ in some]))
        ends = ids == line_end
        times = np.array([0, *(n for _, n in some)])[np.cumsum(ends)]
        seen += np.bincount(ids[~ends], times[~ends], len(model)).astype(np.int64)
    return seen


def count_pieces(docs: DataFrame, model_file: str, text_col: str = "text") -> list[int]:
    """How often the model's own encoding of all documents uses each piece, by id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = len(model)
    shared = docs.sparkSession.sparkContext.broadcast(model.serialized_model_proto())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen, words = SentencePieceProcessor(model_proto=shared.value), np.zeros(size, np.int64), Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid and (text := text.as_py()):
                    words.update(_WORDS.findall(" " + text))
                    if len(words) > _KNOWN_WORDS:
                        seen += pieces_of_words(own, words)
                        words.clear()
        seen += pieces_of_words(own, words)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["piece", "n"])

    counts = [0] * size
    for piece, n in docs.select(F.col(text_col)).mapInArrow(run, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect():
        counts[piece] = n
    return counts


#: Documents encoded at a time.
_ROWS = 500
_CHANGE = "array<struct<position: int, ids: array<int>, instead: array<int>>>"
_OTHERS = pa.list_(pa.struct([
    ("score", pa.float64()),
    ("changes", pa.list_(pa.struct([("position", pa.int32()), ("ids", pa.list_(pa.int32())), ("instead", pa.list_(pa.int32()))]))),
]))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", n: int = 2, keep: Sequence[str] = (), decode: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, the columns to ``keep``, ``ids`` and ``score`` of the best segmentation, and the ``others``.

    Each of the ``n - 1`` others has its score and its changes: from a position
    in ``ids`` on, which ids stand instead of which. A null text has null ids.
    With ``decode``, the text that the ids spell is added as ``decoded``; that
    spares the ids a second way to Python.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        solve = known.remembered()
        # A few rows at a time, so that long texts don't fill the memory.
        for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
            ids, scores, others = [], [], []
            for text in batch.column(0):
                text = text.as_py()
                if text is None:
                    ids.append(None), scores.append(None), others.append(None)
                    continue
                words = _WORDS.findall(" " + text) if text else []
                solved = list(map(solve, words))
                ids.append(b"".join([w[0] for w in solved]))
                scores.append(total := sum([w[1] for w in solved]))
                # The n best of the text differ only in the words that lose least by a change.
                near = heapq.nsmallest(n - 1, range(len(words)), key=[w[2] for w in solved].__getitem__)
                choices = [known.best(words[i], n) for i in near]
                others.append([
                    {"score": total - loss, "changes": [
                        {"position": sum(len(w[0]) for w in solved[: near[i]]) // 4, "ids": np.frombuffer(solved[near[i]][0], np.int32), "instead": choices[i][choice][1]}
                        for i, choice in chosen
                    ]}
                    for loss, chosen in n_best(choices, n)[1:]
                ])
            ends = np.cumsum([0] + [len(x or b"") // 4 for x in ids]).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(x or b"" for x in ids), np.int32)), mask=pa.array([x is None for x in ids]))
            texts = [pa.array([None if x is None else known.decode(memoryview(x).cast("i")) for x in ids], pa.string())] if decode else []
            columns = [*batch.columns[1:], listed, pa.array(scores, pa.float64()), pa.array(others, _OTHERS), *texts]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[1:], "ids", "score", "others", *["decoded"] * decode])

    texts = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("doc_id"), *keep)
    found = StructType.fromDDL(f"ids array<int>, score double, others array<struct<score: double, changes: {_CHANGE}>>" + ", decoded string" * decode)
    return texts.mapInArrow(run, StructType([*texts.schema.fields[1:], *found.fields]))


def decode_ids(rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids spell; null for null ids."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else shared.value.decode(x.tolist()))

    return rows.withColumn("decoded", F.pandas_udf(decode, "string")(F.col(ids_col)))


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_corpus(docs: DataFrame, model_file: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Pieces of every document, their number and the text ``decoded`` from them, with the columns to ``keep``.

    A null text counts as empty.
    """
    model_file = model_file or default_model()
    vocabulary = Vocabulary.read(model_file).weighted(count_pieces(docs, model_file))
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *keep)
    return encode_texts(text, vocabulary, keep=keep, decode=True).withColumn("n_pieces", F.size("ids").cast("long"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The best segmentation of every document, the runner-up, the number of pieces, and the text decoded from them."""
    return encode_corpus(read_table(spark, root, "documents"))
