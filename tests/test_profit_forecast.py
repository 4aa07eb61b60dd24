import os

from pyspark.sql import functions as F

from marquee.functions import parse_number
from marquee.plans import profit_forecast as p


def test_forecast_beats_the_share_and_knows_no_outcome(spark, sf001, tmp):
    cat = spark.read.parquet(f"{sf001}/movie_records.parquet")
    rows = p.forecast(cat, f"{tmp}/model").collect()
    train = p.before_release(cat).where("release_date < '2015-01-01'").agg(F.avg("label")).first()[0]
    error = lambda guess: sum((guess(r) - r.profitable) ** 2 for r in rows) / len(rows)
    assert len(rows) >= 200 and all(r.release_date >= "2015-01-01" for r in rows)
    assert error(lambda r: r.probability) <= 1.05 * error(lambda r: train)
    assert os.path.isdir(f"{tmp}/model")
    # later outcomes and what follows a release change no probability
    later = (F.col("release_date") >= "2015-01-01") & parse_number("revenue").isNotNull()
    changed = cat.withColumns({"revenue": F.when(later, F.lit("1")).otherwise(F.col("revenue")), "popularity": F.lit("9"), "vote_average": F.lit(None).cast("string")})
    again = p.forecast(changed, f"{tmp}/again").collect()
    assert sorted(round(r.probability, 9) for r in again) == sorted(round(r.probability, 9) for r in rows)


def test_few_records(spark, sf001, tmp):
    cat = spark.read.parquet(f"{sf001}/movie_records.parquet")
    assert p.forecast(cat, f"{tmp}/a", "1800-01-01").count() == 0
    one = cat.where("revenue = '0' AND budget = '0' AND length(release_date) = 10").limit(1).withColumns({"release_date": F.lit("2001-02-03"), "runtime": F.lit(None).cast("string")})
    both = one.union(one.withColumn("release_date", F.lit("2020-02-03")))
    assert p.forecast(both, f"{tmp}/b").count() == 1
