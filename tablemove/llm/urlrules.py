"""Judge urls by allow and block rules on hosts and paths, with a sort-merge range join.

A host is written backwards, label by label, and followed by the path:
``www.example.com/en/`` becomes ``com.example.www/en/``. A rule then covers one
interval of keys, from its own key to the last key that begins with it. The
intervals nest or are apart, so a sweep over all keys in order needs to know
only which rule is on top of the stack of open ones. That changes where a rule
opens or closes; the rule that holds for a url's key is the one named at the
last change before it.

A rule also fits subdomains. A url therefore enters the sweep once for its
host and once for each parent domain, and the longest rule found wins.
Every step is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemove.sources import read_table
from tablemove.workspace import shared_dir

#: (rule, verdict) pairs: the com, net and example.com sections that a crawl takes or leaves out.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column, path: Column) -> Column:
    """Bytes that sort like the reversed host, then the path."""
    labels = F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")
    return F.concat(labels.cast("binary"), F.lit(b"\x00"), path.cast("binary"))


def _changes(rules: DataFrame) -> DataFrame:
    """Where the top of the stack changes: ``key``, and ``top``, the rule that holds from there (null: none).

    Each rule opens at its key and closes behind all keys that begin with it.
    After a change at depth d the top is the rule that last opened at depth d.
    Rules nest only within one host, so hosts are swept apart.
    """
    slash = F.instr("rule", "/")
    host = F.when(slash > 0, F.substring("rule", F.lit(1), slash - 1)).otherwise(F.col("rule"))
    path = F.when(slash > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise(F.lit(""))
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rules = rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    rules = rules.select(host.alias("host"), _key(host, path).alias("key"), F.struct(F.length("rule").alias("size"), "rule", "verdict").alias("opened"))
    rules = rules.groupBy("host", "key").agg(F.max("opened").alias("opened"))
    ends = rules.select("host", F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(None).cast(rules.schema["opened"].dataType).alias("opened"))
    both = rules.union(ends)
    sweep = Window.partitionBy("host").orderBy("key")
    both = both.withColumn("depth", F.sum(F.when(F.col("opened").isNull(), -1).otherwise(1)).over(sweep))
    level = Window.partitionBy("host", "depth").orderBy("key")
    top = F.when(F.col("depth") > 0, F.last("opened", ignorenulls=True).over(level))
    return both.select("key", F.struct(top.alias("rule")).alias("change"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``rule`` (a host, then a path prefix that begins with ``/``)
    and ``verdict``. The longest rule that fits wins; a url that none fits, a
    null one too, gets no rule and the ``default`` verdict. If a rule is listed
    with two verdicts, the first by alphabet holds. Columns of ``pages`` that
    have one of the four names are replaced.
    """
    shared_dir(pages.sparkSession)
    found = ("host", "path", "rule", "verdict")
    pages = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    places = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.", -1)
    count = F.size(labels)
    domains = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(labels, i, count), "."))
    asked = places.withColumn("domain", F.explode(domains)).select(
        _key(F.col("domain"), F.col("path")).alias("key"), F.struct("host", "path").alias("asked")
    )
    changes = _changes(rules)
    rows = changes.withColumn("asked", F.lit(None).cast(asked.schema["asked"].dataType)).unionByName(
        asked.withColumn("change", F.lit(None).cast(changes.schema["change"].dataType))
    )
    # Ranges of keys, fixed by the checkpoint, are swept side by side; each starts from the last change before it.
    ranges = (
        rows.repartitionByRange(F.col("key"), F.col("asked").isNotNull(), F.xxhash64("asked"))
        .withColumn("range", F.spark_partition_id()).checkpoint()
    )
    order = F.struct("key", F.col("asked").isNotNull())
    last = ranges.where("change is not null").groupBy("range").agg(F.max_by("change", order).alias("last"))
    starts = ranges.select("range").distinct().join(last, "range", "left").select(
        "range", F.last("last", ignorenulls=True).over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("start")
    )
    sweep = Window.partitionBy("range").orderBy("key", F.col("asked").isNotNull())
    swept = ranges.withColumn("now", F.last("change", ignorenulls=True).over(sweep.rowsBetween(Window.unboundedPreceding, 0)))
    top = F.coalesce("now", "start")["rule"]
    best = (
        swept.where("asked is not null").join(starts, "range")
        .groupBy("asked.host", "asked.path").agg(F.max(top).alias("best"))
    )
    others = [F.col(f"`{c}`") for c in pages.columns if c not in found]
    return pages.join(best, ["host", "path"], "left").select(
        *others, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the crawl rules on every page."""
    rules = spark.createDataFrame(list(RULES), "rule string, verdict string")
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict", "url")
