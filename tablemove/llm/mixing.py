"""Interleave the sources of a corpus in proportion to target weights.

Each source's documents form blocks. With weight w (a share of all slots),
block k of a source is released at slot floor((k - 1) / w) and due before slot
ceil(k / w). Slot by slot, the released block with the earliest deadline goes
next. That keeps every source less than one block away from its exact share at
every point (Pfair scheduling). Weights are whole numbers, so the schedule
repeats after as many slots as they add up to; one period is computed, in one
row of a small table, and every document finds its slot from its own block's
number. Every step is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemove.sources import read_table

#: Documents counted together when the documents of a source are numbered.
_BUCKET_ROWS = 100_000


def damped_weights(docs: DataFrame, source_col: str = "source", period: int = 1000) -> DataFrame:
    """Weights in proportion to the square root of each source's size.

    They add up to about ``period``. Small sources get more than their share of
    documents, and large ones less; each gets one slot at least.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sqrt(F.count(F.lit(1))).alias("root"))
    total = sizes.agg(F.sum("root")).first()[0]
    return sizes.select("source", F.greatest(F.lit(1), F.round(F.col("root") * period / F.lit(total))).cast("long").alias("weight"))


def period_slots(weights: DataFrame) -> DataFrame:
    """One period of the schedule: ``source``, ``block`` (from 0), ``slot``, the source's ``blocks`` and the ``period``.

    ``weights`` has ``source`` and a positive whole ``weight``; it is one row
    per source and small, whatever the size of the corpus.
    """
    listed = weights.where("weight > 0").groupBy("source").agg(F.max("weight").cast("long").alias("weight"))
    table = listed.agg(F.array_sort(F.collect_list(F.struct("weight", "source"))).alias("sources"), F.sum("weight").alias("period"))
    # done: blocks that each source has had. A block's window is [floor(done * period / weight), ceil((done + 1) * period / weight)).
    schedule = F.expr("""
        aggregate(
          sequence(0L, period - 1),
          named_struct('done', transform(sources, s -> 0L), 'order', cast(array() as array<int>)),
          (state, slot) -> transform(array(array_min(filter(
              transform(sources, (s, i) -> named_struct(
                'due', if(state.done[i] * period div s.weight <= slot and state.done[i] < s.weight,
                          ((state.done[i] + 1) * period + s.weight - 1) div s.weight, null),
                'i', i)),
              x -> x.due is not null)).i),
            next -> named_struct(
              'done', transform(state.done, (n, i) -> if(i = next, n + 1, n)),
              'order', concat(state.order, array(next))))[0],
          state -> state.order)
    """)
    slots = table.where("period > 0").select("sources", "period", F.posexplode(schedule).alias("slot", "next"))
    turn = Window.partitionBy("next").orderBy("slot")
    return slots.select(
        F.expr("sources[next].source").alias("source"), (F.row_number().over(turn) - 1).cast("long").alias("block"),
        F.col("slot").cast("long").alias("slot"), F.expr("sources[next].weight").alias("blocks"), "period",
    )


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", block_rows: int = 16) -> DataFrame:
    """Give every document its place in the mix: ``mix_block``, ``mix_slot`` and ``mix_offset`` are added.

    Read in order of slot and offset, the corpus keeps each source less than a
    block from its target share for as long as all sources last; when one has
    run out, the others go on in proportion. No document is dropped or
    repeated. Within a source the order is pseudo-random, by a hash of the id.
    A null source is a source of its own, and sources without a positive
    weight come last, in no slot (null). Columns with the new names are replaced.
    """
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("mix_block", "mix_slot", "mix_offset")))
    everything = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(everything, F.col(source_col).alias("source"), F.xxhash64(id_col).alias("draw"))
    # Numbers within a source come from counts of narrow ranges of the hash, so a large source is numbered by many tasks.
    total = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    sizes = total.select(F.col("source").alias("of"), F.ceil(F.col("n") / _BUCKET_ROWS).alias("buckets"))
    slots = period_slots(weights)
    shares = slots.select(F.col("source").alias("of"), "blocks", "period").distinct()
    bucket = F.pmod(F.shiftrightunsigned("draw", 1), F.col("buckets"))
    sources = sizes.join(shares, sizes["of"].eqNullSafe(shares["of"]), "left").select(sizes["of"], "buckets", "blocks", "period")
    placed = rows.join(sources, rows["source"].eqNullSafe(sources["of"])).withColumn("bucket", bucket).drop("of")
    counts = placed.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("source").alias("of"), F.col("bucket").alias("at"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "bucket").orderBy("draw")
    numbered = placed.withColumn("number", F.row_number().over(inside) - 1)
    numbered = numbered.join(starts, numbered["source"].eqNullSafe(starts["of"]) & (numbered["bucket"] == starts["at"]))
    number = F.col("number") + F.col("start")
    numbered = numbered.withColumn("mix_block", F.expr(f"(number + start) div {block_rows}")).withColumn("mix_offset", (number % block_rows).cast("int")).drop("of")
    turns = slots.select(F.col("source").alias("of"), F.col("block").alias("turn"), "slot")
    mixed = numbered.join(turns, numbered["source"].eqNullSafe(turns["of"]) & (F.expr("mix_block % blocks") == turns["turn"]), "left")
    return mixed.select("row.*", "mix_block", F.expr("mix_block div blocks * period + slot").alias("mix_slot"), "mix_offset")


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """Rows that have ``mix_slot`` and ``mix_offset``, sorted into the order of the mix."""
    return mixed.orderBy(F.col("mix_slot").asc_nulls_last(), "mix_offset")


def mixed_corpus(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The documents, with their own columns only, sorted into the order of the mix.

    Tables are not read back in the order in which they were written. To store
    a mix, keep the columns of ``mix_sources`` and sort with ``in_mix_order``.
    """
    return in_mix_order(mix_sources(docs, weights, id_col, source_col)).select(*(F.col(f"`{c}`") for c in docs.columns))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Where each document stands when sources are mixed by the square root of their size."""
    docs = read_table(spark, root, "documents").select("doc_id", "source")
    return mix_sources(docs, damped_weights(docs))
