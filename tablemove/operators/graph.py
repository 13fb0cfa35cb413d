"""Iterative graph walks expressed as joins and aggregations.

Each round is one join plus one aggregation; the loop stops when a round adds
nothing.  Lineage is cut every round with a reliable checkpoint into the
session's shared checkpoint folder, so a lost executor recomputes at most one
round.  No round ever forms all pairs inside a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemove.workspace import shared_dir

_CUT_EVERY = 1


def _cut(df: DataFrame, rnd: int) -> DataFrame:
    """Materialise a round in the shared checkpoint folder (cuts lineage)."""
    if rnd % _CUT_EVERY == 0:
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def reachability(edges: DataFrame) -> DataFrame:
    """All (start, node, depth) reachable by one or more edges, shortest depth.

    ``edges`` has columns ``src`` and ``dst``.  Breadth-first: round d extends
    the paths found in round d-1 by one edge and keeps pairs not seen before.
    A start that reaches itself appears with its shortest cycle length.
    """
    edges = _cut(edges.select("src", "dst").distinct(), 0)
    frontier = edges.select(F.col("src").alias("start"), F.col("dst").alias("node"), F.lit(1).alias("depth"))
    seen = frontier
    depth = 1
    while True:
        step = (
            frontier.join(edges, frontier["node"] == edges["src"])
            .select("start", F.col("dst").alias("node"))
            .distinct()
            .join(seen.select("start", "node"), ["start", "node"], "left_anti")
            .withColumn("depth", F.lit(depth + 1))
        )
        step = _cut(step, depth)
        if step.isEmpty():
            break
        seen = _cut(seen.unionByName(step), depth)
        frontier = step
        depth += 1
    return seen


def dag_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Longest-path level of each node; null for nodes on or behind a cycle.

    ``nodes`` has ``node``; ``edges`` has ``src`` (the dependent) and ``dst``
    (what it reads), both inside ``nodes``.  Level 0 for nodes without edges;
    otherwise 1 + the largest level of its ``dst`` nodes, assigned once all of
    them have a level.
    """
    edges = _cut(edges.select("src", "dst").distinct(), 0)
    nodes = _cut(nodes.select("node").distinct(), 0)
    need = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n_deps"))
    level = nodes.join(need, nodes["node"] == need["src"], "left_anti").select("node", F.lit(0).alias("level"))
    rnd = 0
    while True:
        rnd += 1
        known = level.select(F.col("node").alias("dst"), F.col("level").alias("dl"))
        ready = (
            edges.join(level.select(F.col("node").alias("src")), "src", "left_anti")
            .join(known, "dst")
            .groupBy("src")
            .agg(F.count(F.lit(1)).alias("n_known"), F.max("dl").alias("dl"))
            .join(need, "src")
            .where(F.col("n_known") == F.col("n_deps"))
            .select(F.col("src").alias("node"), (F.col("dl") + 1).alias("level"))
        )
        ready = _cut(ready, rnd)
        if ready.isEmpty():
            break
        level = _cut(level.unionByName(ready), rnd)
    return nodes.join(level, "node", "left").select("node", F.col("level").cast("int").alias("level"))


def connected_components(edges: DataFrame, node_col: str, via_col: str) -> DataFrame:
    """Connected groups of ``node_col`` values linked through shared ``via_col`` values.

    Min-label propagation over the bipartite (node, via) graph: each via takes
    the smallest label of its nodes, each node the smallest label of its vias.
    Returns ``node`` and ``label`` (the smallest node name in its group).
    Aggregations are per via and per node, so a via linked to very many nodes
    is combined map-side instead of expanding into node pairs.
    """
    e = _cut(edges.select(F.col(node_col).alias("node"), F.col(via_col).alias("via")).distinct(), 0)
    labels = e.select("node").distinct().withColumn("label", F.col("node"))
    rnd = 0
    while True:
        rnd += 1
        via_label = e.join(labels, "node").groupBy("via").agg(F.min("label").alias("vl"))
        new = (
            e.join(via_label, "via")
            .groupBy("node")
            .agg(F.min("vl").alias("nl"))
            .join(labels, "node")
            .select("node", F.least("nl", "label").alias("label"), (F.col("nl") < F.col("label")).alias("moved"))
        )
        new = _cut(new, 0)
        labels = new.select("node", "label")
        if new.where("moved").isEmpty():
            break
    return labels
