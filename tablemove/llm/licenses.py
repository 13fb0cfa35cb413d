"""Find short license notices in texts, with their exact wording or a few typing errors.

A notice with e allowed edits is cut into e + 1 pieces. Whatever the edits,
one piece stays whole (the pigeonhole principle), so a fast search for exact
pieces finds every candidate. Around each candidate, bounded-error matching by
the ``regex`` library checks the edits and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.sources import read_table


@dataclass(frozen=True)
class Notice:
    """A license's short notice, in lower-case words.

    ``name`` is the part that tells licenses apart and may not be misspelt;
    one edit is allowed for every ten other characters, two at most.
    """

    label: str
    phrase: str
    name: str

    @cached_property
    def edits(self) -> int:
        return min(2, (len(self.phrase) - len(self.name)) // 10)

    @cached_property
    def pieces(self) -> list[tuple[int, bytes]]:
        """Consecutive parts of the phrase, each with its place."""
        text, n = self.phrase.encode(), self.edits + 1
        cuts = [len(text) * i // n for i in range(n + 1)]
        return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        """Whole words with at most the allowed edits outside the name."""
        before, name, after = self.phrase.partition(self.name)
        sides = [f"(?P<{key}>{regex.escape(side)}){{e<={self.edits}}}" if side else "" for key, side in (("a", before), ("b", after))]
        return regex.compile(rf"(?<= ){sides[0]}{regex.escape(name)}{sides[1]}(?= )".encode(), regex.BESTMATCH)


#: Notices that projects and pages put beside their content.
NOTICES = (
    Notice("mit", "under the mit license", "mit"),
    Notice("apache-2", "apache license version 2", "apache"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
    Notice("cc-by-sa", "cc by sa", "cc by sa"),
    Notice("gpl", "under the gnu general public license", "general"),
    Notice("lgpl", "under the gnu lesser general public license", "lesser"),
    Notice("mpl-2", "mozilla public license version 2", "mozilla"),
    Notice("bsd", "under the bsd license", "bsd"),
    Notice("reserved", "all rights reserved", "rights"),
)

_FOLD = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def find_notices(text: bytes, notices: Iterable[Notice]) -> tuple[int, list[dict]]:
    """The number of words of a text, and its notices in order.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    """
    words = text.translate(_FOLD).split()
    line = b" " + b" ".join(words) + b" "
    found = []
    for notice in notices:
        phrase = notice.phrase.encode()
        places: dict[int, tuple[int, int]] = {}
        for offset, piece in notice.pieces:
            at = line.find(piece)
            while at >= 0:
                start = at - offset
                if start > 0 and line.startswith(b" " + phrase + b" ", start - 1):
                    places[start] = (start + len(phrase), 0)
                elif notice.edits:
                    low = max(0, start - notice.edits - 1)
                    match = notice.pattern.search(line, low, start + len(phrase) + notice.edits + 1)
                    if match and (edits := sum(match.fuzzy_counts)) <= notice.edits:
                        places.setdefault(match.start(), (match.end(), edits))
                at = line.find(piece, at + 1)
        exact = [(a, b) for a, (b, edits) in places.items() if not edits]
        for start, (end, edits) in sorted(places.items()):
            if edits and any(a < end and start < b for a, b in exact):
                continue  # the exact notice, seen with an edit
            found.append({
                "label": notice.label, "phrase": notice.phrase, "edits": edits, "first_word": line.count(b" ", 0, start) - 1,
                "matched": line[start:end].decode("utf-8", "replace"),
            })
    return len(words), sorted(found, key=lambda x: (x["first_word"], x["label"]))


_FOUND = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.string()), ("edits", pa.int32()), ("first_word", pa.int64()), ("matched", pa.string())]))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``notices``, the places where notices stand.

    Each place has the notice's ``label`` and ``phrase``, the number of
    ``edits``, its ``first_word`` (from 0) and the ``matched`` words. A null text counts as empty.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places = zip(*(find_notices(text, notices) for text in batch.column(1).to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(places, _FOUND)], ["doc_id", "n_words", "notices"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    place = "label: string, phrase: string, edits: int, first_word: long, matched: string"
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, notices array<struct<{place}>>")


#: The notices whose exact places the license report counts.
COUNTED = ("under the mit license", "apache license version 2", "cc by nc")


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that each document names, exactly or misspelt, and how sure that is.

    ``score`` is 1 with an exact notice, less by a quarter for each edit of the best other one, 0 without any.
    """
    counted = F.filter("notices", lambda x: (x["edits"] == 0) & x["phrase"].isin(*COUNTED))
    starts = F.transform(counted, lambda x: x["first_word"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    return license_notices(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size(counted).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(counted).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: 1 - x["edits"] / 4.0)), F.lit(0.0)).alias("score"),
        "notices",
    )
