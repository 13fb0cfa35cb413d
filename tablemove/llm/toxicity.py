"""Score documents for toxicity with a chain of linear classifiers.

The categories have an order. Each one's logistic regression sees the words of
a document and the probabilities of all categories before it. For training,
those probabilities come from models that did not see the document
(out-of-fold predictions), so a later model learns how far an earlier one can
be trusted on new text. Only terms that go with a category beyond chance enter
its model, and a lasso penalty leaves few of them with a weight.

The models are fitted in one task on a labelled sample of bounded size.
Documents are scored where they lie, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.sources import read_table

#: Words that tell kinds of toxicity apart among documents labelled toxic.
KINDS = {
    "insult": ("clown", "idiot", "loser", "moron", "stupid"),
    "contempt": ("disgusting", "pathetic", "scum", "trash", "worthless"),
}
_STEM = 4
_WORD = re.compile(r"[^\W\d_]+")
#: Lasso penalty, how many standard errors from chance a term must be to enter a model, and how many of the strongest enter.
_PENALTY, _BEYOND_CHANCE, _STRONGEST = 0.002, 4.5, 500
_STEPS = 150


def terms(text: str | None) -> set[str]:
    """Lower-case words, and the first letters of longer ones marked with ``*``, for words with endings."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:_STEM] + "*" for w in words if len(w) > _STEM}


@dataclass(frozen=True)
class Link:
    """One category's model: weights of terms and of the earlier categories' probabilities."""

    category: str
    intercept: float
    weights: dict[str, float]
    earlier: tuple[float, ...]

    def probability(self, found: Iterable[str], before: list[float]) -> float:
        score = self.intercept + sum(self.weights.get(t, 0.0) for t in found) + sum(w * p for w, p in zip(self.earlier, before))
        return float(_sigmoid(score))


def _sigmoid(score):
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


@dataclass(frozen=True)
class Sample:
    """Documents as (document, term) pairs of numbers, with the size of both lists."""

    doc: np.ndarray
    term: np.ndarray
    n_docs: int
    n_terms: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """For each document, the sum of its terms' weights."""
        return np.bincount(self.doc, weights[self.term], self.n_docs)

    def gathered(self, values: np.ndarray) -> np.ndarray:
        """For each term, the sum of its documents' values."""
        return np.bincount(self.term, values[self.doc], self.n_terms)

    def only(self, keep: np.ndarray) -> Sample:
        chosen = keep[self.term]
        return Sample(self.doc[chosen], (np.cumsum(keep) - 1)[self.term[chosen]], self.n_docs, int(keep.sum()))


def fit(sample: Sample, before: np.ndarray, label: np.ndarray, used: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Intercept, term weights and weights of the columns of ``before``, from the documents marked in ``used``.

    Accelerated proximal gradient steps on centred, scaled columns. With one
    class only, the intercept alone gives that class's share.
    """
    share = used / max(1, used.sum())
    mean = float(share @ label)
    intercept = math.log((mean + 1e-6) / (1 - mean + 1e-6))
    weights, earlier = np.zeros(sample.n_terms), np.zeros(before.shape[1])
    if not 0 < mean < 1:
        return intercept, weights, earlier
    often = sample.gathered(share)
    spread = np.sqrt(np.maximum(often * (1 - often), 1e-12))
    chance = _BEYOND_CHANCE * math.sqrt(mean * (1 - mean) / used.sum())
    strength = np.abs(sample.gathered(share * (label - mean))) / spread
    weakest = np.sort(strength)[-_STRONGEST] if len(strength) > _STRONGEST else 0.0
    keep = strength >= max(_PENALTY, chance, weakest)
    known, n = sample.only(keep), int(keep.sum())
    centre = np.concatenate([often[keep], share @ before])
    scale = 1 / np.concatenate([spread[keep], np.sqrt(share @ (before - share @ before) ** 2) + 1e-6])

    def forward(x: np.ndarray) -> np.ndarray:
        x = x * scale
        return known.times(x[:n]) + before @ x[n:] - centre @ x

    def back(r: np.ndarray) -> np.ndarray:
        return scale * (np.concatenate([known.gathered(r), r @ before]) - centre * r.sum())

    x = np.ones(len(scale))
    for _ in range(20):
        x = back(share * forward(x / max(np.linalg.norm(x), 1e-12)))
    step = 1 / (0.3 * max(np.linalg.norm(x), 1.0))
    x = ahead = np.zeros(len(scale))
    level = level_ahead = intercept
    pace = 1.0
    for _ in range(_STEPS):
        error = share * (_sigmoid(level_ahead + forward(ahead)) - label)
        moved = ahead - step * back(error)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * _PENALTY, 0)
        level_moved = level_ahead - step * error.sum()
        faster = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        push = (pace - 1) / faster
        ahead, level_ahead = moved + push * (moved - x), level_moved + push * (level_moved - level)
        x, level, pace = moved, level_moved, faster
    x = x * scale
    weights[keep], earlier = x[:n], x[n:]
    return level - float(centre @ x), weights, earlier


def _learn(categories: list[str], folds: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        found = table["terms"].combine_chunks()
        coded = found.flatten().dictionary_encode()
        doc = np.repeat(np.arange(len(found), dtype=np.int32), found.value_lengths().to_numpy())
        term = coded.indices.to_numpy()
        # Words of a handful of documents say little and are most of the vocabulary.
        keep = np.bincount(term, minlength=len(coded.dictionary)) >= min(10, max(1, len(found) / 50))
        sample = Sample(doc, term, len(found), len(keep)).only(keep)
        names = coded.dictionary.filter(pa.array(keep)).to_pylist()
        fold = table["fold"].to_numpy()
        before = np.empty((len(found), 0))
        chain = []
        for category in categories:
            label = table[category].to_numpy().astype(float)
            intercept, weights, earlier = fit(sample, before, label, np.ones(len(found)))
            chain.append({"category": category, "intercept": intercept, "earlier": earlier.tolist(), "weights": [(names[i], weights[i]) for i in np.flatnonzero(weights)]})
            if category != categories[-1]:
                unseen = np.zeros(len(found))
                for part in range(folds):
                    a, w, e = fit(sample, before, label, (fold != part).astype(float))
                    unseen = np.where(fold == part, _sigmoid(a + sample.times(w) + before @ e), unseen)
                before = np.column_stack([before, unseen])
        yield pa.RecordBatch.from_pylist(chain, _CHAIN)

    return run


_CHAIN = pa.schema([
    ("category", pa.string()), ("intercept", pa.float64()), ("earlier", pa.list_(pa.float64())), ("weights", pa.map_(pa.string(), pa.float64())),
])


def train(docs: DataFrame, labels: DataFrame, kinds: dict[str, tuple[str, ...]] = KINDS, max_rows: int = 20_000, folds: int = 3) -> list[Link]:
    """Fit the chain on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The last category is ``toxic`` itself. Before it come ``kinds``: toxic
    documents that hold one of a kind's words. At most ``max_rows`` labelled
    documents are used, those whose ids have the smallest hashes; that bound
    also allows their ids to be broadcast and one task to fit the models. A
    category that all or none of them have gets a constant probability, and
    without any labelled document nothing counts as toxic.
    """
    categories = [*kinds, "toxic"]
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    found = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(terms(t))), "array<string>")
    of_kind = [(F.arrays_overlap("terms", F.array(*map(F.lit, words))).cast("int") * F.col("toxic")).alias(kind) for kind, words in kinds.items()]
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(folds)).alias("fold")
    rows = rows.withColumn("terms", found("text")).select("doc_id", "terms", fold, *of_kind, "toxic").repartition(1).sortWithinPartitions("doc_id")
    links = rows.mapInArrow(_learn(categories, folds), "category string, intercept double, earlier array<double>, weights map<string, double>").collect()
    if not links:
        return [Link(c, -20.0, {}, (0.0,) * i) for i, c in enumerate(categories)]
    return [Link(r.category, r.intercept, r.weights, tuple(r.earlier)) for r in links]


def score(docs: DataFrame, chain: list[Link], text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, a struct with one probability per category. A null text counts as empty."""
    known = frozenset(term for link in chain for term in link.weights)

    def probabilities(text: str | None) -> list[float]:
        found, before = sorted(known & terms(text)), []
        for link in chain:
            before.append(link.probability(found, before))
        return before

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([probabilities(t) for t in texts], columns=[link.category for link in chain], dtype=float)

    scored = F.pandas_udf(run, ", ".join(f"{link.category} double" for link in chain))
    return docs.withColumn("toxicity", scored(F.col(text_col)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``toxicity`` (see ``score``) and ``is_toxic``, by a chain trained on the labelled ones among them."""
    return score(docs, train(docs, labels)).withColumn("is_toxic", F.col("toxicity.toxic") >= threshold)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by kind and in all."""
    docs, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    return toxicity_scores(docs.select("doc_id", "text"), labels).select("doc_id", "is_toxic", "toxicity.*")
