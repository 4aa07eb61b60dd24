"""How many shared films link performers to a given one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.docs import docs
from marquee.session import land


def separation(records: DataFrame, start: str | None = None) -> DataFrame:
    """``performer, n_records, steps``: the fewest films in a chain from ``start`` (by default the
    performer in the most records), null where no chain leads there.

    Performers are reached film by film: one round finds everyone who shares a film with those
    found in the round before. Pairs of performers are never built, however large a cast is.
    The joins are merges: broadcasts would send everyone found through the driver, round by round.
    """
    names = F.array_distinct(F.transform("cast", lambda n: F.trim(n)))
    cast = records.select(F.monotonically_increasing_id().alias("record"), names.alias("names")).select("record", F.explode("names").alias("performer"))
    cast = land(cast.where("performer <> ''"), "casts")
    found = cast.groupBy("performer").agg(F.count(F.lit(1)).alias("n_records"))
    if start is None:
        most = found.orderBy(F.desc("n_records"), "performer").first()
        start = most.performer if most else None
    reached = land(cast.where(F.col("performer") == start).select("performer", F.lit(0).alias("steps")).distinct(), "reached")
    newest, open_, steps = reached, cast, 0
    while not newest.isEmpty():
        steps += 1
        films = open_.join(newest.hint("merge"), "performer", "left_semi").select("record").distinct()
        met = open_.join(films.hint("merge"), "record", "left_semi").select("performer").distinct()
        newest = land(met.join(reached.hint("merge"), "performer", "left_anti").withColumn("steps", F.lit(steps)), "reached")
        open_ = land(open_.join(films.hint("merge"), "record", "left_anti"), "casts")  # a film leads nowhere twice
        reached = reached.union(newest)
    return found.join(reached.hint("merge"), "performer", "left").select("performer", "n_records", "steps")


def performer_separation(spark: SparkSession, folder: str) -> DataFrame:
    return separation(docs(spark, folder))
