"""Allow and block rules for URLs, joined by one sorted sweep.

A rule holds for its host, all subdomains of it, and every path that starts with the
rule's; the longest rule that fits decides. Host labels are reversed (``com.example``),
so all keys that a rule covers form one interval of the sorted keys. A URL has one key
per parent domain. Interval starts, interval ends and keys are sorted together: a start
opens a rule, an end closes it, and since such intervals nest, the open rules are a
stack whose top is the longest.

The sort is Spark's range partitioning, with the row number as a last sort column, so
that a host or URL with any share of the rows spreads over many ranges. A rule that is
open across a range's border is opened again at the start of the next range; as rules
nest, no more than one stack of them is added per range. All steps are DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import land

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
OPEN, KEY, CLOSE = 0, 1, 2

#: (host, path, verdict) of the rules that crawled pages are judged by.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Sort key of reversed host labels and a path; binary, so that 0xFF ends an interval."""
    return F.concat(F.concat_ws(".", labels), F.lit("\0"), path).cast("binary")


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per row of ``urls``: its id, host, path, the deciding rule (null when none
    fits) and the verdict (then ``default``).

    ``rules`` has host, path and verdict; a null path is empty, rules without host or
    verdict are left out, and of equal rules the greater verdict (``block``) holds. Of two
    fitting rules of equal length, the longer host decides. Rows that repeat an id are
    judged one by one; no rules or no URLs are fine.
    """
    rule_host = F.split(F.translate("host", UPPER, LOWER), r"\.")
    rules = (rules.where("host IS NOT NULL AND verdict IS NOT NULL")
             .select(rule_host.alias("labels"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .groupBy("labels", "path").agg(F.max("verdict").alias("verdict"))
             .select(F.size("labels").alias("n_labels"), _key(F.reverse("labels"), F.col("path")).alias("key"),
                     F.struct((F.length(F.concat_ws(".", "labels")) + F.length("path")).alias("length"),
                              F.length(F.concat_ws(".", "labels")).alias("host_length"),
                              F.concat(F.concat_ws(".", "labels"), "path").alias("rule"), "verdict").alias("rule")))
    rules = land(rules, "url-rules")
    deepest = rules.agg(F.max("n_labels")).first()[0] or 1

    host, path = host_and_path(urls[url_col].cast("string"))
    labels = F.reverse(F.split("host", r"\."))
    keys = (urls.select(urls[id_col].alias("id"), host.alias("host"), path.alias("path"))
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("n", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest)))))
            .select(_key(F.slice(labels, F.lit(1), F.col("n")), F.col("path")).alias("key"), F.lit(KEY).alias("kind"),
                    "row", "id", "host", "path"))
    opens = rules.select("key", F.lit(OPEN).alias("kind"), "rule", F.col("key").alias("of"))
    closes = rules.select(F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(CLOSE).alias("kind"), "rule", F.col("key").alias("of"))
    events = keys.unionByName(opens.unionByName(closes), allowMissingColumns=True)
    events = land(events.repartitionByRange("key", "kind", "row").withColumn("part", F.spark_partition_id()), "url-sweep")

    spans = (events.where(F.col("kind") != KEY).groupBy("of")
             .agg(F.min("part").alias("first"), F.max("part").alias("last"), F.first("rule").alias("rule")).where("last > first"))
    again = spans.select(F.explode(F.sequence(F.col("first") + 1, F.col("last"))).alias("part"), F.col("of").alias("key"),
                         F.lit(OPEN).alias("kind"), "rule", "of")
    sweep = Window.partitionBy("part").orderBy("key", "kind")
    depth = F.sum(F.when(F.col("kind") == OPEN, 1).when(F.col("kind") == CLOSE, -1).otherwise(0)).over(
        sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marks = events.where(F.col("kind") != KEY).unionByName(again, allowMissingColumns=True)
    most = marks.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 0
    so_far = sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stack = [F.last(F.when((F.col("kind") == OPEN) & (F.col("depth") == d), F.col("rule")), ignorenulls=True).over(so_far)
             for d in range(1, most + 1)]
    top = F.coalesce(*[F.when(F.col("depth") == d, s) for d, s in enumerate(stack, 1)]) if stack else F.first("rule").over(so_far)
    swept = (events.unionByName(again, allowMissingColumns=True).withColumn("depth", depth)
             .withColumn("top", top).where(F.col("kind") == KEY))
    return (swept.groupBy("row").agg(F.first("id").alias("id"), F.first("host").alias("host"), F.first("path").alias("path"),
                                     F.max("top").alias("top"))
            .select(F.col("id").alias(id_col), "host", "path", F.col("top.rule").alias("rule"),
                    F.coalesce("top.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page's URL."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)
