"""Film recommendations from rating events, and how good their estimates are.

The estimate of a rating is the mean rating, plus how much better or worse than it the
film is rated, plus how much kinder or harsher than others the user rates. Both effects
are drawn towards zero when few ratings support them. A film's effect is the same for all
users, so films have one order, and a user's best unseen films are the first in it that
they have not rated. Work therefore grows with the number of ratings, not with users
times films.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.sampling import keyed_split
from marquee.plans.ratings import one_per_event, ratings
from marquee.session import land

#: An effect counts as if this many ratings without any effect were there too.
PRIOR_RATINGS = 10
#: Effects are whole multiples of this, so that sums are exact and equal estimates are ties.
STEP = 2.0**-20


def _stepped(c: Column) -> Column:
    return F.round(c / STEP) * STEP


@dataclass
class RatingModel:
    mean: float
    films: DataFrame  # movie_id, film_effect
    users: DataFrame  # user_id, user_effect


def rated_events(df: DataFrame) -> DataFrame:
    """One row per event that carries a rating, from its earliest delivery."""
    events = one_per_event(df.select("rating_id", "user_id", "movie_id", "rating", "received_at"))
    return events.filter(F.col("rating").isNotNull())


def fit(events: DataFrame) -> RatingModel | None:
    """Fit on rated events; None when there is none."""
    mean = events.agg(F.avg("rating")).first()[0]
    if mean is None:
        return None
    mean = round(mean / STEP) * STEP
    effect = lambda rest: _stepped(F.sum(rest) / (F.count(F.lit(1)) + PRIOR_RATINGS))
    films = land(events.groupBy("movie_id").agg(effect(F.col("rating") - mean).alias("film_effect")), "film-effects")
    users = events.join(films, "movie_id").groupBy("user_id").agg(
        effect(F.col("rating") - mean - F.col("film_effect")).alias("user_effect"))
    return RatingModel(mean, films, land(users, "user-effects"))


def estimates(events: DataFrame, model: RatingModel) -> DataFrame:
    """``events`` with ``estimate``. An unknown user or film has no effect."""
    known = events.join(model.films, "movie_id", "left").join(model.users, "user_id", "left")
    return known.withColumn("estimate", F.lit(model.mean) + F.coalesce("film_effect", F.lit(0.0))
                            + F.coalesce("user_effect", F.lit(0.0))).drop("film_effect", "user_effect")


def in_order(films: DataFrame) -> DataFrame:
    """Films with ``place``, 1 for the best. Ranges of the order are numbered apart and then
    put behind each other, so no task sorts all films."""
    best_first = [F.col("film_effect").desc(), F.col("movie_id").asc()]
    parts = land(films.repartitionByRange(*best_first).withColumn("part", F.spark_partition_id()), "film-order")
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # a row per partition
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = F.row_number().over(Window.partitionBy("part").orderBy(*best_first))
    return parts.join(sizes.select("part", before.alias("before")), "part").select(
        "movie_id", "film_effect", (F.col("before") + own).alias("place"))


def recommend(df: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, movie_id, score``: for every user with a rating, the ``k`` films of
    the highest estimates among those without a row from them; all when there are fewer.

    Of the first ``k + m`` films, a user with rows for ``m`` films has at least ``k`` left.
    """
    model = fit(rated_events(df))
    if model is None:
        return df.sparkSession.createDataFrame([], "user_id long, rank int, movie_id long, score double")
    seen = df.select("user_id", "movie_id").distinct()
    reach = seen.groupBy("user_id").agg((F.count(F.lit(1)) + k).alias("reach"))
    places = model.users.join(reach, "user_id").select("user_id", "user_effect", F.explode(F.sequence(F.lit(1), F.col("reach"))).alias("place"))
    unseen = places.join(in_order(model.films), "place").join(seen, ["user_id", "movie_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return unseen.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "user_id", "rank", "movie_id", (F.lit(model.mean) + F.col("film_effect") + F.col("user_effect")).alias("score"))


def held_out_error(df: DataFrame, seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """``n_test, rmse, baseline_rmse`` on events held out by their id: of the model, and of
    the mean as every estimate. No row when either side is empty."""
    train, test = keyed_split(land(rated_events(df), "rated-events"), "rating_id", seed, train_share)
    model = fit(train)
    if model is None:
        return df.sparkSession.createDataFrame([], "n_test long, rmse double, baseline_rmse double")
    mean = train.agg(F.avg("rating")).first()[0]
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("rating") - guess, F.lit(2.0))))
    return estimates(test, model).agg(
        F.count(F.lit(1)).alias("n_test"), error(F.col("estimate")).alias("rmse"), error(F.lit(mean)).alias("baseline_rmse"),
    ).filter(F.col("n_test") > 0)


def film_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return recommend(ratings(spark, folder), k)


def rating_estimate_error(spark: SparkSession, folder: str) -> DataFrame:
    return held_out_error(ratings(spark, folder))
