"""Rating events: joins to the catalog, per-film summaries, profiles, the merge.

Rating events outnumber catalog records by far, and one film holds about a tenth of
all events. Spark's adaptive execution splits that film's
partition when a join meets it; per-film counts rely on partial aggregation, which
combines each task's rows before the shuffle; the vote correlation never builds the
join at all but combines per-film sums.

Repeated deliveries share a ``rating_id``; queries about events count each id once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import film_number, halve_even_square_odd, keyed_uniform, parity_transform, parse_number
from marquee.operators.profile import describe_numeric, null_profile
from marquee.operators.python_udf import filter_values, map_values
from marquee.operators.topk import top_k
from marquee.plans.catalog import catalog, is_profitable, write_profile_report
from marquee.plans.sqlbits import film_no, num
from marquee.session import materialize, scratch_path
from marquee.sinks.table import AppendOnlyTable, CommitConflict
from marquee.sources.files import read_table
from marquee.sources.schemas import RATINGS_SCHEMA

RATINGS = "ratings"
_COLUMNS = RATINGS_SCHEMA.names
HOT_FILM = 1


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RATINGS)


# -- building blocks ----------------------------------------------------------------

def catalog_films(cat: DataFrame, *columns: str) -> DataFrame:
    """Catalog records keyed by film number (``movie_id`` as a number); records
    whose id is not a number are left out."""
    return cat.select(film_number("movie_id").alias("movie_id"), *columns).filter(
        F.col("movie_id").isNotNull()
    )


def one_per_event(df: DataFrame) -> DataFrame:
    """One row per ``rating_id``: the values of its earliest delivery.

    Deliveries of one event that share ``received_at`` are identical, so taking each
    column at the least ``received_at`` reads one whole delivery. Every buffer is
    fixed-width, so Spark aggregates by hash, partially on each task, with the shuffle
    on ``rating_id`` spread evenly.
    """
    rest = [c for c in df.columns if c not in ("rating_id", "received_at")]
    return df.groupBy("rating_id").agg(
        *[F.min_by(c, "received_at").alias(c) for c in rest],
        F.min("received_at").alias("received_at"),
    ).select(*df.columns)


def is_late(hours: int = 1):
    return F.col("received_at") > F.col("rated_at") + F.expr(f"INTERVAL {hours} HOURS")


def attach_films(events: DataFrame, cat: DataFrame) -> DataFrame:
    """Each rating row paired with each catalog record of its film."""
    films = catalog_films(cat, "title", "release_date")
    return events.join(films, ["movie_id"], "inner")


def profitable_films(cat: DataFrame) -> DataFrame:
    """Film numbers with at least one profitable record, once each."""
    return catalog_films(cat.filter(is_profitable())).distinct()


def vote_correlation(events: DataFrame, cat: DataFrame) -> DataFrame:
    """``n_pairs, corr`` of rating against catalog vote average over all pairs of a
    rating and a catalog record of the same film.

    Both sides are reduced to per-film sums before they meet (count, sum and sum of
    squares), so the join carries one row per film on each side and the fan-out of
    pairs is never built: for a film with ratings r and votes v,
    ``sum(r*v) = sum(r) * sum(v)`` over its pairs, and so on.
    """
    r = events.filter(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).cast("double").alias("nr"),
        F.sum("rating").alias("sr"),
        F.sum(F.col("rating") * F.col("rating")).alias("srr"),
        F.min("rating").alias("least_r"), F.max("rating").alias("most_r"),
    )
    votes = catalog_films(cat, parse_number("vote_average").alias("v")).filter(F.col("v").isNotNull())
    # Squares of values far from zero would swallow their spread; measured from the mean they don't.
    centre = votes.agg(F.avg("v")).first()[0] or 0.0
    v = (
        votes.withColumn("v", F.col("v") - F.lit(centre))
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("nv"),
            F.sum("v").alias("sv"),
            F.sum(F.col("v") * F.col("v")).alias("svv"),
            F.min("v").alias("least_v"), F.max("v").alias("most_v"),
        )
    )
    pairs = r.join(v, "movie_id", "inner")
    s = pairs.agg(
        F.sum(F.col("nr") * F.col("nv")).alias("n"),
        F.sum(F.col("sr") * F.col("nv")).alias("sx"),
        F.sum(F.col("sv") * F.col("nr")).alias("sy"),
        F.sum(F.col("srr") * F.col("nv")).alias("sxx"),
        F.sum(F.col("svv") * F.col("nr")).alias("syy"),
        F.sum(F.col("sr") * F.col("sv")).alias("sxy"),
        (F.min("least_r") < F.max("most_r")).alias("x_varies"),
        (F.min("least_v") < F.max("most_v")).alias("y_varies"),
    )
    n = F.coalesce(F.col("n"), F.lit(0.0))
    cxx = F.col("sxx") - F.try_divide(F.col("sx") * F.col("sx"), n)
    cyy = F.col("syy") - F.try_divide(F.col("sy") * F.col("sy"), n)
    cxy = F.col("sxy") - F.try_divide(F.col("sx") * F.col("sy"), n)
    defined = (n >= 2) & F.col("x_varies") & F.col("y_varies")
    corr = F.when(defined, F.try_divide(cxy, F.sqrt(cxx * cyy)))
    # Clamp rounding overshoot into [-1, 1]; least/greatest skip nulls, so keep null as is.
    clamped = F.when(corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
    return s.select(n.cast("bigint").alias("n_pairs"), clamped.alias("corr"))


# -- queries --------------------------------------------------------------------------

def rating_vote_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return vote_correlation(ratings(spark, folder), catalog(spark, folder))


def profitable_film_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events on films some catalog record shows as profitable, and the mean
    of their ratings."""
    events = ratings(spark, folder).join(profitable_films(catalog(spark, folder)),
                            ["movie_id"], "left_semi")
    per_event = events.groupBy("rating_id").agg(F.max("rating").alias("rating"))
    return per_event.agg(F.count(F.lit(1)).alias("n_events"), F.avg("rating").alias("mean_rating"))


def film_summary(spark: SparkSession, folder: str, movie_id: int = HOT_FILM) -> DataFrame:
    """Distinct events of one film: how many, how many rated, their mean rating and
    the first and last time one was rated. A film without events gives zeros and nulls."""
    events = ratings(spark, folder).filter(F.col("movie_id") == F.lit(movie_id))
    per_event = events.groupBy("rating_id").agg(
        F.max("rating").alias("rating"), F.min("rated_at").alias("rated_at")
    )
    rated = F.col("rating").isNotNull()
    return per_event.agg(
        F.lit(movie_id).cast("bigint").alias("movie_id"),
        F.count(F.lit(1)).alias("n_events"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
        F.min(F.when(rated, F.col("rated_at"))).alias("first_rated_at"),
        F.max(F.when(rated, F.col("rated_at"))).alias("last_rated_at"),
    )


def uniform_draws(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A reproducible draw in [0, 1) per row, keyed by ``rating_id``."""
    return ratings(spark, folder).select("rating_id", keyed_uniform("rating_id", seed).alias("u"))


def distinct_users_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users: each task keeps a fixed-size sketch,
    so memory does not grow with the number of users."""
    return ratings(spark, folder).agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def mapped_ids(spark: SparkSession, folder: str, fn: Callable = halve_even_square_odd) -> DataFrame:
    """A caller's Python function applied to every ``rating_id``, in Arrow batches."""
    return map_values(ratings(spark, folder), "rating_id", fn, "value", keep=["rating_id"])


def parity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The even/odd transform of every ``rating_id`` as a column expression: the same
    values as ``mapped_ids`` without leaving the JVM."""
    return ratings(spark, folder).select("rating_id", parity_transform("rating_id").alias("value"))


def is_odd(n) -> bool:
    """Example predicate: the value is odd."""
    return n % 2 == 1


def filtered_by_predicate(spark: SparkSession, folder: str, predicate: Callable = is_odd) -> DataFrame:
    """Rows whose ``rating_id`` a caller's Python predicate accepts, in Arrow batches."""
    return filter_values(ratings(spark, folder), "rating_id", predicate)


def ratings_with_films(spark: SparkSession, folder: str) -> DataFrame:
    joined = attach_films(ratings(spark, folder), catalog(spark, folder))
    return joined.select("rating_id", "user_id", "movie_id", "rating", "rated_at", "title", "release_date")


def orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows whose film number matches no catalog record."""
    films = catalog_films(catalog(spark, folder)).distinct()
    return ratings(spark, folder).join(films, ["movie_id"], "left_anti").select(*_COLUMNS)


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return describe_numeric(ratings(spark, folder), ["rating_id", "user_id", "movie_id", "rating"])


def null_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Null count per column; also written as ``column: count`` lines."""
    res = materialize(null_profile(ratings(spark, folder)))
    write_profile_report(res, out or scratch_path(spark, "ratings-nulls"))
    return res


def missing_rating(spark: SparkSession, folder: str) -> DataFrame:
    return ratings(spark, folder).filter(F.col("rating").isNull())


def most_rated(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k films with the most distinct events, with their least catalog title.

    Counting distinct ids per film shuffles on ``(movie_id, rating_id)`` first, so the
    hot film's events spread over all tasks; only k films then look up a title.
    """
    counts = (
        ratings(spark, folder).select("movie_id", "rating_id").distinct()
        .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    # The k best films are computed once and stored; both uses below read them.
    best = materialize(top_k(counts, [F.col("n_ratings").desc(), F.col("movie_id").asc()], k))
    # A title belongs to a film when the record's trimmed id text is the film's number
    # written out.
    ids = best.select("movie_id", F.col("movie_id").cast("string").alias("id_text"))
    titles = (
        catalog(spark, folder)
        .select(F.trim("movie_id").alias("id_text"), "title")
        .filter(F.col("title").isNotNull())
        .join(ids, "id_text", "inner")
        .groupBy("movie_id").agg(F.min("title").alias("title"))
    )
    return (
        best.join(titles, "movie_id", "left")
        .select(F.col("rank").cast("int"), "movie_id", "n_ratings", "title")
    )


# The rating scale: 0.5 to 5.0 in steps of 0.5.
SCALE_LOW, SCALE_HIGH, SCALE_STEP = 0.5, 5.0, 0.5


def off_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows whose value is not on the 0.5-5.0 half-star scale (for example a
    10.0 sent by a client on another scale); rows without a value are not included."""
    r = F.col("rating")
    on_scale = r.between(SCALE_LOW, SCALE_HIGH) & (F.pmod(r, F.lit(SCALE_STEP)) == 0)
    return ratings(spark, folder).filter(r.isNotNull() & ~on_scale)


def late(spark: SparkSession, folder: str, hours: int = 1) -> DataFrame:
    return ratings(spark, folder).filter(is_late(hours))


def per_event(df: DataFrame) -> DataFrame:
    """One row per ``rating_id`` with the values every copy shares."""
    return df.groupBy("rating_id").agg(
        F.first("user_id").alias("user_id"), F.first("movie_id").alias("movie_id"),
        F.max("rating").alias("rating"), F.min("rated_at").alias("rated_at"),
    )


def film_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated film: distinct events, rated events, mean rating and the least catalog
    title. Events are reduced to one row per film before meeting the catalog, so the
    hot film is one row by then."""
    per_film = per_event(ratings(spark, folder)).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
    )
    titles = (catalog_films(catalog(spark, folder), "title").filter(F.col("title").isNotNull())
              .groupBy("movie_id").agg(F.min("title").alias("title")))
    return per_film.join(titles, "movie_id", "left").select(
        "movie_id", "title", "n_events", "n_rated", "mean_rating")


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: distinct events, rated events, mean rating, first and last rating time.
    Very active users are combined on every task before the shuffle."""
    return per_event(ratings(spark, folder)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"),
    )


def monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month of ``rated_at`` (``yyyy-MM``): distinct events, rated events
    and their mean rating."""
    return per_event(ratings(spark, folder)).groupBy(
        F.date_format("rated_at", "yyyy-MM").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_events"), F.count("rating").alias("n_rated"),
          F.avg("rating").alias("mean_rating"))


def genre_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre named in a film's catalog records: distinct rating events on films of
    that genre, how many carry a rating, and their mean.

    Events are reduced to one row of sums per film before they meet the film-to-genre
    table (one row per film and genre), so the hot film is a single row by then and
    nothing fans out.
    """
    per_film = per_event(ratings(spark, folder)).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("nr"), F.sum("rating").alias("sr"))
    genres = (
        catalog_films(catalog(spark, folder), F.explode(F.split(F.col("genres"), r"\|")).alias("genre"))
        .withColumn("genre", F.trim("genre")).filter(F.col("genre") != "")
        .distinct()
    )
    return per_film.join(genres, "movie_id", "inner").groupBy("genre").agg(
        F.sum("n").alias("n_events"), F.sum("nr").alias("n_rated"),
        F.try_divide(F.sum("sr"), F.sum("nr")).alias("mean_rating"),
    )


# -- the merge -------------------------------------------------------------------------

# Width of the rating-id ranges the ratings table is partitioned by. Event ids grow
# with arrival, so a batch of deliveries touches few ranges and the merge reads only
# those ranges' ids from the table.
ID_RANGE_WIDTH = 10_000_000


def ratings_table(spark: SparkSession, path: str, id_range_width: int = ID_RANGE_WIDTH) -> AppendOnlyTable:
    """The merged ratings table, partitioned by ``id_range = rating_id div width``."""
    return AppendOnlyTable(spark, path, RATINGS_SCHEMA,
                           partition_by={"id_range": F.floor(F.col("rating_id") / id_range_width)})


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, table_path: str,
                     commit_id: str | None = None, id_range_width: int = ID_RANGE_WIDTH) -> DataFrame:
    """Insert the events of ``deliveries`` that the ratings table lacks, one row per
    ``rating_id`` from its earliest delivery, in one atomic commit.

    The table is read only from the lowest to the highest id range the deliveries touch. Running it again over
    the same deliveries inserts nothing; a run stopped before its commit leaves the
    table as it was. When another merge commits meanwhile, this one starts again from the
    new table, so merges at the same time insert an event once. Returns the rows this call
    inserted.
    """
    table = ratings_table(spark, table_path, id_range_width)
    batch = deliveries.select(*_COLUMNS)
    id_range = F.floor(F.col("rating_id") / id_range_width)
    low, high = batch.agg(F.min(id_range), F.max(id_range)).first()
    commit_id = commit_id or uuid.uuid4().hex
    while not table.has_commit(commit_id):
        version = table.version()
        known = table.read_partitioned().filter(F.col("id_range").between(low, high))
        new = one_per_event(batch).join(known.select("rating_id"), "rating_id", "left_anti")
        try:
            table.append(new, commit_id, after=version)
        except CommitConflict:
            continue
    return table.read_commit(commit_id)


def merge_delivery_folder(spark: SparkSession, deliveries_path: str, table_path: str) -> DataFrame:
    """Read the delivery folder with the declared schema and merge it; returns the table."""
    deliveries = spark.read.schema(RATINGS_SCHEMA).parquet(deliveries_path)
    merge_deliveries(spark, deliveries, table_path)
    return ratings_table(spark, table_path).read()


# -- the same results stated in SQL (DuckDB) -------------------------------------------

_ALL = ", ".join(_COLUMNS)
_FILMS = f"SELECT {film_no('movie_id')} AS movie_id, title, release_date, vote_average, budget, revenue FROM movie_records"

LATE_SQL = f"SELECT {_ALL} FROM ratings WHERE received_at > rated_at + INTERVAL 1 HOUR"

MISSING_RATING_SQL = f"SELECT {_ALL} FROM ratings WHERE rating IS NULL"

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM ratings"
    for i, c in enumerate(_COLUMNS)
)

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n_nonnull, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value FROM ratings"
    for c in ("rating_id", "user_id", "movie_id", "rating")
)

RATINGS_WITH_FILMS_SQL = (
    "SELECT r.rating_id, r.user_id, r.movie_id, r.rating, r.rated_at, f.title, f.release_date "
    f"FROM ratings r JOIN ({_FILMS}) f ON r.movie_id = f.movie_id"
)

ORPHANS_SQL = (
    f"SELECT {_ALL} FROM ratings r WHERE NOT EXISTS "
    f"(SELECT 1 FROM ({_FILMS}) f WHERE f.movie_id = r.movie_id)"
)

VOTE_CORRELATION_SQL = (
    "SELECT count(*)::BIGINT AS n_pairs, "
    "CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL ELSE corr(x, y) END AS corr "
    f"FROM (SELECT r.rating AS x, {num('f.vote_average')} AS y FROM ratings r JOIN ({_FILMS}) f "
    f"ON r.movie_id = f.movie_id) WHERE x IS NOT NULL AND y IS NOT NULL"
)

PROFITABLE_FILM_RATINGS_SQL = (
    "SELECT count(*)::BIGINT AS n_events, avg(rating) AS mean_rating FROM ("
    "SELECT rating_id, max(rating) AS rating FROM ratings WHERE movie_id IN ("
    f"SELECT movie_id FROM ({_FILMS}) WHERE movie_id IS NOT NULL AND {num('revenue')} > {num('budget')}"
    ") GROUP BY rating_id)"
)

FILM_SUMMARY_SQL = (
    "SELECT 1::BIGINT AS movie_id, count(*)::BIGINT AS n_events, count(rating)::BIGINT AS n_rated, "
    "avg(rating) AS mean_rating, min(rated_at) FILTER (WHERE rating IS NOT NULL) AS first_rated_at, "
    "max(rated_at) FILTER (WHERE rating IS NOT NULL) AS last_rated_at FROM ("
    "SELECT rating_id, max(rating) AS rating, min(rated_at) AS rated_at FROM ratings WHERE movie_id = 1 "
    "GROUP BY rating_id)"
)

UNIFORM_DRAWS_SQL = (
    "SELECT rating_id, ('0x' || substr(md5('42:' || rating_id::VARCHAR), 1, 13))::BIGINT "
    "/ 4503599627370496.0 AS u FROM ratings"
)

MAPPED_IDS_SQL = (
    "SELECT rating_id, CASE WHEN rating_id % 2 = 0 THEN rating_id / 2 "
    "ELSE rating_id::DOUBLE * rating_id::DOUBLE END AS value FROM ratings"
)

FILTERED_BY_PREDICATE_SQL = f"SELECT {_ALL} FROM ratings WHERE rating_id % 2 = 1"

MOST_RATED_SQL = (
    "WITH c AS (SELECT movie_id, count(DISTINCT rating_id)::BIGINT AS n_ratings FROM ratings GROUP BY movie_id), "
    "b AS (SELECT row_number() OVER (ORDER BY n_ratings DESC, movie_id ASC)::INTEGER AS rank, movie_id, n_ratings FROM c) "
    "SELECT b.rank, b.movie_id, b.n_ratings, (SELECT min(title) FROM movie_records m "
    "WHERE trim(m.movie_id) = b.movie_id::VARCHAR) AS title "
    "FROM b WHERE b.rank <= 10"
)

MERGED_TABLE_SQL = (
    f"SELECT {_ALL} FROM (SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY received_at) AS k "
    "FROM ratings) WHERE k = 1"
)

STREAM_COUNTS_SQL = (
    f"SELECT count(*)::BIGINT AS n_events, "
    "count(*) FILTER (WHERE received_at > rated_at + INTERVAL 1 HOUR)::BIGINT AS n_late, "
    f"count(*) FILTER (WHERE rating IS NULL)::BIGINT AS n_no_rating FROM ({MERGED_TABLE_SQL})"
)

_PER_EVENT = ("SELECT rating_id, any_value(user_id) AS user_id, any_value(movie_id) AS movie_id, "
              "max(rating) AS rating, min(rated_at) AS rated_at FROM ratings GROUP BY rating_id")

FILM_STATS_SQL = (
    "SELECT e.movie_id, (SELECT min(title) FROM (" + _FILMS + ") f WHERE f.movie_id = e.movie_id) AS title, "
    "count(*)::BIGINT AS n_events, count(rating)::BIGINT AS n_rated, avg(rating) AS mean_rating "
    f"FROM ({_PER_EVENT}) e GROUP BY e.movie_id"
)

USER_ACTIVITY_SQL = (
    "SELECT user_id, count(*)::BIGINT AS n_events, count(rating)::BIGINT AS n_rated, avg(rating) AS mean_rating, "
    f"min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at FROM ({_PER_EVENT}) GROUP BY user_id"
)

MONTHLY_COUNTS_SQL = (
    "SELECT strftime(rated_at, '%Y-%m') AS month, count(*)::BIGINT AS n_events, "
    f"count(rating)::BIGINT AS n_rated, avg(rating) AS mean_rating FROM ({_PER_EVENT}) GROUP BY 1"
)

GENRE_RATINGS_SQL = (
    "WITH g AS (SELECT DISTINCT movie_id, genre FROM (SELECT " + film_no("movie_id") + " AS movie_id, "
    "trim(unnest(string_split(genres, '|'))) AS genre FROM movie_records) WHERE movie_id IS NOT NULL AND genre <> '') "
    "SELECT g.genre, count(*)::BIGINT AS n_events, count(e.rating)::BIGINT AS n_rated, avg(e.rating) AS mean_rating "
    f"FROM ({_PER_EVENT}) e JOIN g ON e.movie_id = g.movie_id GROUP BY g.genre"
)

OFF_SCALE_SQL = (
    f"SELECT {_ALL} FROM ratings WHERE rating IS NOT NULL "
    "AND NOT (rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2))"
)
