"""JSON films linked to the catalog film of the same year with the closest title.

Titles may differ by a fifth of the longer one's length. Comparing all films of a year would grow
with the square of the catalog, so titles meet over a common piece. A catalog title is cut into
one piece more than the edits that any match may need. An edit touches one piece at most, so
one piece is left whole, and the other title has it, no further away than the edits can move it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.catalog import catalog, year_of
from marquee.plans.docs import docs


def _films(rows: DataFrame, year: Column, name: str) -> DataFrame:
    films = rows.select(F.lower(F.trim("title")).alias(name), year.cast("long").alias("year"))
    return films.where(F.col(name).isNotNull() & F.col("year").isNotNull()).distinct()


def link_titles(records: DataFrame, cat: DataFrame) -> DataFrame:
    """``title, year, catalog_title, distance`` of every different film of ``records``; the last two are
    null where no title of that year in ``cat`` is close enough. Ties go to the first in code-point order.
    """
    known = _films(cat, year_of(F.col("release_date")), "catalog_title")
    wanted = _films(records, F.col("year"), "title")
    size = F.length("catalog_title")
    # a match is at most five quarters as long, and differs by a fifth of that: a quarter
    edits = lambda n: F.floor(n / 4).cast("int")
    start = lambda i: F.floor(i * size / (edits(size) + 1)).cast("int")
    pieces = known.select("*", F.explode(F.sequence(F.lit(0), edits(size))).alias("i")).select(
        "year", "catalog_title", start(F.col("i")).alias("at"), F.substring("catalog_title", start(F.col("i")) + 1, start(F.col("i") + 1) - start(F.col("i"))).alias("piece"))
    own = F.length("title")
    # lengths of the pieces that titles of a fitting length are cut into
    lengths = F.array_distinct(F.flatten(F.transform(
        F.sequence(F.ceil(own * 4 / 5).cast("int"), F.floor(own * 5 / 4).cast("int")),
        lambda n: F.array(F.floor(n / (edits(n) + 1)), F.ceil(n / (edits(n) + 1))))))
    parts = (wanted.select("*", F.explode(lengths.cast("array<int>")).alias("n")).select("*", F.explode(F.sequence(F.lit(0), own - F.col("n"))).alias("place"))
             .select("title", "year", "place", F.substring("title", F.col("place") + 1, F.col("n")).alias("piece")))
    longer = F.greatest(own, size)
    near = (5 * F.abs(own - size) <= longer) & (5 * F.abs(F.col("at") - F.col("place")) <= longer)
    pairs = parts.join(pieces, ["year", "piece"]).where(near).select("title", "year", "catalog_title")
    pairs = pairs.withColumn("distance", F.levenshtein("title", "catalog_title")).where(5 * F.col("distance") <= longer)
    best = pairs.groupBy("title", "year").agg(F.min(F.struct("distance", "catalog_title")).alias("best"))
    return wanted.join(best, ["title", "year"], "left").select("title", "year", "best.catalog_title", "best.distance")


def film_title_links(spark: SparkSession, folder: str) -> DataFrame:
    return link_titles(docs(spark, folder), catalog(spark, folder))


# -- the same result stated in SQL (DuckDB): every two films of a year are compared ------

TITLE_LINKS_SQL = """
WITH j AS (SELECT DISTINCT lower(trim(title)) AS title, year FROM movie_docs WHERE title IS NOT NULL AND year IS NOT NULL),
c AS (SELECT DISTINCT lower(trim(title)) AS catalog_title,
    CASE WHEN regexp_full_match(release_date, '[0-9]{4}(-[0-9]{2}-[0-9]{2})?') THEN release_date[:4]
         WHEN regexp_full_match(release_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN release_date[7:] END::BIGINT AS year
  FROM movie_records WHERE title IS NOT NULL),
p AS (SELECT j.title, year, catalog_title, editdist3(j.title, catalog_title) AS distance FROM j JOIN c USING (year))
SELECT title, year, best.catalog_title, best.distance::INT AS distance FROM j LEFT JOIN (
  SELECT title, year, min({'distance': distance, 'catalog_title': catalog_title}) AS best FROM p
  WHERE 5 * distance <= greatest(length(title), length(catalog_title)) GROUP BY ALL) USING (title, year)
"""
