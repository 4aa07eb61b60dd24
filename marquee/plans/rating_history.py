"""Rating events over time: what was known before each, sittings of users, quantiles per month.

All three read an event once, from its earliest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.ratings import one_per_event, ratings
from marquee.session import scratch_path

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def is_rated():
    return F.col("rating").isNotNull() & ~F.isnan("rating")


def mean_before(df: DataFrame) -> DataFrame:
    """Every event with the number and mean of its film's other ratings known when it was made:
    those received strictly before its ``rated_at``.

    Ratings and questions about them lie on one time line per film. Sums run within a day and over
    the days before, so even the events of a film that many rate are spread over many tasks.
    """
    events = one_per_event(df.select("rating_id", "user_id", "movie_id", "rating", "rated_at", "received_at"))
    event = F.struct("rating_id", "user_id", "rating", "rated_at", (is_rated() & (F.col("received_at") < F.col("rated_at"))).alias("knows_itself"))
    none = F.lit(None)
    line = events.select("movie_id", F.explode(F.array(
        F.struct(F.col("rated_at").alias("at"), F.lit(0).alias("known"), none.cast("double").alias("value"), event.alias("event")),
        F.struct(F.col("received_at").alias("at"), F.lit(1).alias("known"), F.when(is_rated(), F.col("rating")).alias("value"), F.when(F.lit(False), event).alias("event")),
    )).alias("p")).select("movie_id", "p.*").where("known = 0 OR value IS NOT NULL").withColumn("day", F.to_date("at"))
    days = line.groupBy("movie_id", "day").agg(F.count("value").alias("n"), F.sum("value").alias("total"))
    earlier = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # a row per day
    days = days.select("movie_id", "day", F.sum("n").over(earlier).alias("n_days"), F.sum("total").over(earlier).alias("total_days"))
    within = Window.partitionBy("movie_id", "day").orderBy("at", "known").rowsBetween(Window.unboundedPreceding, -1)
    # a question comes before the ratings of its own instant
    line = line.withColumns({"n": F.count("value").over(within), "total": F.sum("value").over(within)}).where("known = 0")
    own = lambda value: F.when(F.col("event.knows_itself"), value).otherwise(0)
    n = F.col("n") + F.coalesce("n_days", F.lit(0)) - own(F.lit(1))
    total = F.coalesce("total", F.lit(0.0)) + F.coalesce("total_days", F.lit(0.0)) - own(F.col("event.rating"))
    return line.join(days, ["movie_id", "day"]).select(
        "event.rating_id", "event.user_id", "movie_id", "event.rating", "event.rated_at", n.alias("n_known"),
        F.when(n > 0, total / n).alias("mean_known"))


def sessions(df: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """One row per sitting: a user's events of which each was made at most ``gap`` after the one before."""
    events = one_per_event(df.select("rating_id", "user_id", "movie_id", "rating", "rated_at", "received_at"))
    return events.groupBy("user_id", F.session_window("rated_at", gap)).agg(
        F.min("rated_at").alias("started_at"), F.max("rated_at").alias("ended_at"), F.count(F.lit(1)).alias("n_ratings"),
        F.size(F.collect_set("movie_id")).cast("long").alias("n_films"), F.avg(F.when(is_rated(), F.col("rating"))).alias("mean_rating"),
    ).drop("session_window")


def monthly_summary(df: DataFrame) -> DataFrame:
    """Per film and month how often each rating was given. Summaries of months add up to those of
    longer periods, and ratings are on a scale, so one stays small however many events it covers."""
    events = one_per_event(df.select("rating_id", "movie_id", "rating", "rated_at", "received_at")).where(is_rated())
    return (events.groupBy("movie_id", F.date_format("rated_at", "yyyy-MM").alias("month"), "rating").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("movie_id", "month").agg(F.sort_array(F.collect_list(F.struct("rating", "n"))).alias("counts")))


def merged(summary: DataFrame, period: str) -> DataFrame:
    """Summaries with equal ``period`` as one."""
    return (summary.select("movie_id", period, F.explode("counts").alias("c")).groupBy("movie_id", period, "c.rating").agg(F.sum("c.n").alias("n"))
            .groupBy("movie_id", period).agg(F.sort_array(F.collect_list(F.struct("rating", "n"))).alias("counts")))


def quantiles(summary: DataFrame, period: str) -> DataFrame:
    """``movie_id, period, n_ratings`` and the quantiles of ``QUANTILES``, each a rating that was
    given: the least one with that share of ratings at or below it."""
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + c["n"])

    def at(share: float):
        start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("double").alias("found"))
        step = lambda s, c: F.struct((s["seen"] + c["n"]).alias("seen"), F.when(
            s["found"].isNull() & (s["seen"] + c["n"] >= share * F.col("n_ratings")), c["rating"]).otherwise(s["found"]).alias("found"))
        return F.aggregate("counts", start, step, lambda s: s["found"])

    return summary.withColumn("n_ratings", total).select("movie_id", F.col(period).alias("period"), "n_ratings", *[at(q).alias(c) for c, q in QUANTILES.items()])


def film_mean_before_rating(spark: SparkSession, folder: str) -> DataFrame:
    return mean_before(ratings(spark, folder))


def user_rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions(ratings(spark, folder))


def film_rating_quantiles(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Store the monthly summaries at ``table``, and read months and years from them alone."""
    table = table or scratch_path(spark, "rating-summaries")
    monthly_summary(ratings(spark, folder)).write.parquet(table)
    months = spark.read.parquet(table)
    years = merged(months.withColumn("year", F.substring("month", 1, 4)), "year")
    return quantiles(months, "month").union(quantiles(years, "year"))


# -- the same results stated in SQL (DuckDB) --------------------------------------------

_EVENTS = ("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY received_at) AS k, "
           "rating IS NOT NULL AND NOT isnan(rating) AS rated FROM ratings) WHERE k = 1")

MEAN_BEFORE_SQL = f"""
WITH e AS MATERIALIZED ({_EVENTS})
SELECT q.rating_id, q.user_id, q.movie_id, q.rating, q.rated_at, count(o.rating_id)::BIGINT AS n_known, avg(o.rating) AS mean_known
FROM e q LEFT JOIN e o ON o.movie_id = q.movie_id AND o.rating_id <> q.rating_id AND o.rated AND o.received_at < q.rated_at
GROUP BY ALL
"""

SESSIONS_SQL = f"""
WITH e AS ({_EVENTS}),
f AS (SELECT *, coalesce(rated_at > lag(rated_at) OVER w + INTERVAL 30 MINUTE, TRUE)::INT AS opens FROM e WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY rated_at, opens DESC ROWS UNBOUNDED PRECEDING) AS session FROM f)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*)::BIGINT AS n_ratings,
  count(DISTINCT movie_id)::BIGINT AS n_films, avg(rating) FILTER (WHERE rated) AS mean_rating
FROM s GROUP BY user_id, session
"""

QUANTILES_SQL = f"""
WITH e AS ({_EVENTS}), p AS (
  SELECT movie_id, strftime(rated_at, '%Y-%m') AS period, rating FROM e WHERE rated
  UNION ALL SELECT movie_id, strftime(rated_at, '%Y'), rating FROM e WHERE rated)
SELECT movie_id, period, count(*)::BIGINT AS n_ratings, quantile_disc(rating, 0.1) AS p10, quantile_disc(rating, 0.5) AS p50,
  quantile_disc(rating, 0.9) AS p90
FROM p GROUP BY ALL
"""
