"""One film table from both film sources, the catalog and the JSON records.

A film is a title and a release year; letter case and padding of titles don't matter.
Records without either can't be placed and are set aside as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.catalog import catalog, year_of
from marquee.plans.docs import docs
from marquee.session import scratch_path


def _plain(text: Column) -> Column:
    return F.lower(F.trim(text))


def merge_films(cat: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The film table, then the catalog and the JSON records set aside.

    Both sources are grouped together in one shuffle. A film's ids and genres are
    gathered as sets, so repeated records shrink before it.
    """
    in_catalog = F.col("title").isNotNull() & year_of(F.col("release_date")).isNotNull()
    in_records = F.col("title").isNotNull() & F.col("year").isNotNull()
    none = F.array().cast("array<string>")
    both = cat.filter(in_catalog).select(
        _plain(F.col("title")).alias("title"), year_of(F.col("release_date")).cast("long").alias("year"), "movie_id",
        F.lit(0).alias("doc"), F.coalesce(F.split("genres", r"\|"), none).alias("genres"),
    ).unionByName(records.filter(in_records).select(
        _plain(F.col("title")).alias("title"), F.col("year").cast("long").alias("year"), F.lit(None).cast("string").alias("movie_id"),
        F.lit(1).alias("doc"), F.concat(F.array("genre"), F.coalesce("genres", none)).alias("genres"),
    ))
    names = F.array_distinct(F.transform(F.flatten(F.collect_set("genres")), _plain))
    films = both.groupBy("title", "year").agg(
        F.sort_array(F.collect_set("movie_id")).alias("movie_ids"),
        F.sum("doc").alias("n_docs"),
        F.sort_array(F.filter(names, lambda g: g != "")).alias("genres"),
    )
    return films, cat.filter(~in_catalog), records.filter(~in_records)


def film_master(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write ``films``, ``aside/catalog`` and ``aside/records`` under ``out``; returns the films."""
    out = out or scratch_path(spark, "film-master")
    films, *aside = merge_films(catalog(spark, folder), docs(spark, folder))
    films.write.parquet(f"{out}/films")
    for name, rows in zip(("catalog", "records"), aside, strict=True):
        rows.write.parquet(f"{out}/aside/{name}")
    return spark.read.parquet(f"{out}/films")


# -- the same result stated in SQL (DuckDB) --------------------------------------------

FILM_MASTER_SQL = """
WITH c AS (
  SELECT lower(trim(title)) AS title, movie_id, string_split(genres, '|') AS genres,
    CASE WHEN regexp_full_match(release_date, '[0-9]{4}(-[0-9]{2}-[0-9]{2})?') THEN release_date[:4]
         WHEN regexp_full_match(release_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN release_date[7:] END::BIGINT AS year
  FROM movie_records),
d AS (SELECT lower(trim(title)) AS title, year, list_append(coalesce(genres, []), genre) AS genres FROM movie_docs),
films AS (SELECT title, year FROM c UNION SELECT title, year FROM d),
ids AS (SELECT title, year, list_sort(list(DISTINCT movie_id) FILTER (WHERE movie_id IS NOT NULL)) AS movie_ids FROM c GROUP BY ALL),
n AS (SELECT title, year, count(*)::BIGINT AS n_docs FROM d GROUP BY ALL),
names AS (SELECT title, year, lower(trim(unnest(genres))) AS genre FROM (SELECT title, year, genres FROM c UNION ALL SELECT title, year, genres FROM d)),
g AS (SELECT title, year, list_sort(list(DISTINCT genre)) AS genres FROM names WHERE genre <> '' GROUP BY ALL)
SELECT title, year, coalesce(movie_ids, []) AS movie_ids, coalesce(n_docs, 0) AS n_docs, coalesce(genres, []) AS genres
FROM films LEFT JOIN ids USING (title, year) LEFT JOIN n USING (title, year) LEFT JOIN g USING (title, year)
WHERE title IS NOT NULL AND year IS NOT NULL
"""
