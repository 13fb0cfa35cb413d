"""Prepare a text corpus for training: drop toxic and similar documents, cut repeated passages, mix sources, encode.

Every stage takes (spark, docs, root) and returns a DataFrame, which is
written before the next stage reads it. ``root`` holds the ``labels`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.llm import mixing, pieces, repeats, setjoin, toxicity
from tablemove.sources import read_table
from tablemove.workspace import new_area


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier chain doesn't find toxic."""
    scored = toxicity.toxicity_scores(docs, read_table(spark, root, "labels"))
    return scored.where(~F.col("is_toxic")).select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares most five-word sequences."""
    return setjoin.without_similar(docs, n=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the passages of 200 bytes or more that stand elsewhere too."""
    return repeats.without_repeats(docs, size=200).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with their places in an order that interleaves the sources by the square root of their size."""
    return mixing.in_mix_order(mixing.mix_sources(docs, mixing.damped_weights(docs)))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The vocabulary pieces of every document, with its source and its place in the mix."""
    return pieces.encode_corpus(docs, keep=["source", "mix_slot", "mix_offset"])


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram join", drop_similar),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is kept in the shared folder.

    Sort the result with ``mixing.in_mix_order`` to read it in the order of the mix.
    """
    area = new_area(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{area}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
