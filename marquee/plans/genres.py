"""Sets of genres that many films combine."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import film_number
from marquee.plans.catalog import catalog
from marquee.session import land


def combinations(cat: DataFrame, least_percent: float = 1.0) -> DataFrame:
    """``genres, n_genres, n_films, lift`` of every set of two or more genres that at least
    ``least_percent`` of the films with a genre have. ``lift`` compares with films that combine
    genres by chance.

    A film is a catalog number; all its records count together, letter case and padding don't.
    """
    name = F.lower(F.trim(F.col("genre")))
    films = (cat.select(film_number("movie_id").alias("film"), F.explode(F.split("genres", r"\|")).alias("genre"))
             .where(F.col("film").isNotNull()).select("film", name.alias("genre")).where("genre <> ''")
             .groupBy("film").agg(F.collect_set("genre").alias("items")))
    films = land(films.select("items"), "film-genres")
    n = films.count()
    if not n:
        return cat.sparkSession.createDataFrame([], "genres string, n_genres int, n_films long, lift double")
    # a little less support than asked for, so that rounding loses no set; the exact rule follows
    sets = FPGrowth(minSupport=min(1.0, max(0.0, least_percent / 100 - 1e-9))).fit(films).freqItemsets
    share = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("genre"), (F.col("freq") / n).alias("share"))
    names = F.array_sort("items")
    combined = (sets.where((F.size("items") > 1) & (100 * F.col("freq") >= least_percent * n))
                .select(names.alias("names"), "freq", F.explode(names).alias("genre")).join(share, "genre")
                .groupBy("names", "freq").agg(F.array_sort(F.collect_list("share")).alias("shares")))
    by_chance = F.aggregate("shares", F.lit(1.0), lambda a, b: a * b)
    return combined.select(F.array_join("names", "|").alias("genres"), F.size("names").alias("n_genres"), F.col("freq").alias("n_films"),
                           (F.col("freq") / n / by_chance).alias("lift"))


def genre_combinations(spark: SparkSession, folder: str) -> DataFrame:
    return combinations(catalog(spark, folder))
