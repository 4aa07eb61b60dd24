"""Will a film earn more than its budget? A forecast from what is known before its release.

A logistic regression learns from films released before a given day and is judged on later
ones, as it would be used. What only becomes known after a release (revenue, popularity, votes,
status) never reaches the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import film_number, parse_number
from marquee.plans.catalog import catalog, is_profitable
from marquee.session import land, scratch_path

NUMBERS = ["budget", "has_budget", "runtime", "plot_length"]
#: Features that genres, language, audience and month of release are hashed to.
TRAITS = 256
RESULT = "movie_id long, release_date string, profitable boolean, probability double"


def before_release(cat: DataFrame) -> DataFrame:
    """Dated records with a budget and a revenue: what was known before release, and the outcome."""
    budget, runtime = parse_number("budget"), parse_number("runtime")
    named = lambda kind, c: F.concat(F.lit(f"{kind}:"), F.coalesce(c, F.lit("")))
    genres = F.transform(F.split(F.coalesce("genres", F.lit("")), r"\|"), lambda g: named("genre", F.lower(F.trim(g))))
    traits = F.concat(genres, F.array(named("language", F.col("original_language")), named("adult", F.col("adult")), named("month", F.substring("release_date", 6, 2))))
    return cat.where(F.col("release_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & film_number("movie_id").isNotNull() & is_profitable().isNotNull()).select(
        film_number("movie_id").alias("movie_id"), "release_date", is_profitable().alias("profitable"), is_profitable().cast("double").alias("label"),
        F.log1p(F.greatest(budget, F.lit(0.0))).alias("budget"), (budget > 0).cast("double").alias("has_budget"),
        F.when(runtime > 0, runtime).alias("runtime"), F.log1p(F.length("overview").cast("double")).alias("plot_length"), traits.alias("traits"))


def forecast(cat: DataFrame, model_path: str, first_test_day: str = "2015-01-01") -> DataFrame:
    """``movie_id, release_date, profitable, probability`` of every record released on
    ``first_test_day`` or later, by a model of the records before it, which is saved at ``model_path``.

    A missing feature takes the training records' median. No rows without training records.
    """
    rows = land(before_release(cat), "forecast-records")
    train, later = rows.where(F.col("release_date") < first_test_day), rows.where(F.col("release_date") >= first_test_day)
    if train.isEmpty():
        return cat.sparkSession.createDataFrame([], RESULT)
    # a column without any value has no median
    known = train.agg(*[F.count(c).alias(c) for c in NUMBERS]).first().asDict()
    numbers = [c for c in NUMBERS if known[c]]
    filled = [f"{c}_filled" for c in numbers]
    steps = Pipeline(stages=[
        Imputer(strategy="median", inputCols=numbers, outputCols=filled),
        HashingTF(inputCol="traits", outputCol="hashed", numFeatures=TRAITS, binary=True),
        VectorAssembler(inputCols=[*filled, "hashed"], outputCol="features"),
        LogisticRegression(regParam=0.02),
    ])
    model = steps.fit(train)
    model.write().save(model_path)
    return model.transform(later).select("movie_id", "release_date", "profitable", vector_to_array("probability")[1].alias("probability"))


def profit_forecast(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    return forecast(catalog(spark, folder), model_path or scratch_path(spark, "profit-model"))
