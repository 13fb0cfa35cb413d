"""Connected components of a large undirected graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemove.workspace import new_area, remove_own


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` holds the two ends of each link in its first two columns; null
    ends and loops are ignored, repeated links count once. Returns ``node`` and
    ``component`` for nodes that have a link. Every round hangs each node's
    larger, then smaller neighbours on its smallest neighbour, which takes a
    logarithmic number of rounds even for long chains. A round is written to
    the shared folder, where it replaces the one before; only its size and
    checksum reach the driver.
    """
    spark, rounds = links.sparkSession, 0
    area = new_area(spark, "components")

    def stored(stars: DataFrame) -> DataFrame:
        stars.write.parquet(f"{area}/{rounds}")
        return spark.read.parquet(f"{area}/{rounds}")

    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    stars = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    stars = stored(stars)
    before = None
    while True:
        now = stars.agg(F.count("u"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before or not now[0]:
            break
        before = now
        both = stars.union(stars.select("v", "u"))
        lowest = _lowest(both).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        joined = large.join(_lowest(large), "u")
        small = joined.select("u", F.col("m").alias("v")).union(joined.where("v > m").select("v", "m"))
        rounds += 1
        stars = stored(small.distinct())
        remove_own(spark, f"{area}/{rounds - 1}")
    leaves = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.union(stars.select("v", "v").distinct())
