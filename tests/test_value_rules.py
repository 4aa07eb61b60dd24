"""Small made-up rows with known answers for rules that are easy to get nearly right."""

import math
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from marquee.functions import parity_transform, parse_number
from marquee.operators.python_udf import filter_values, map_values
from marquee.plans import catalog, docs, manifest, ratings
from marquee.sinks.table import CommitConflict
from marquee.sources.files import read_csv_inferred
from marquee.sources.schemas import RATINGS_SCHEMA
from marquee.streaming import latest_totals, start_counts


def test_a_number_ends_where_the_text_ends(spark):
    df = spark.createDataFrame([("12",), ("12\n",), (" 1.5E+07 ",)], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [12.0, None, 1.5e7]


def test_parity_of_integers_that_doubles_skip(spark):
    odd = 2**53 + 1
    assert spark.createDataFrame([(odd,)], "n long").select(parity_transform("n")).first()[0] == float(odd) ** 2


def test_callers_functions_see_nan_but_not_null(spark):
    df = spark.createDataFrame([(1.0,), (math.nan,), (None,)], "x double")
    got = [r[0] for r in map_values(df, "x", lambda v: 7.0 if math.isnan(v) else v, "y", keep=[]).collect()]
    assert got == [1.0, 7.0, None]
    assert filter_values(df, "x", math.isnan).count() == 1


def test_a_genre_named_twice_counts_once(spark, tmp):
    names = ["movie_id", "budget", "revenue", "genres"]
    row = {"movie_id": "1", "budget": "1", "revenue": "2", "genres": "Drama| Drama|War"}
    spark.createDataFrame([tuple(row.get(n) for n in names)], ", ".join(f"{n} string" for n in names)).write.parquet(f"{tmp}/movie_records.parquet")
    assert {(r.genre, r.n_records) for r in catalog.genre_profitability(spark, tmp).collect()} == {("Drama", 1), ("War", 1)}


@pytest.mark.parametrize("votes, defined", [(["1000000", "1000000.5"], True), (["1000000", "1000000"], False)])
def test_votes_are_constant_only_when_equal(spark, votes, defined):
    events = spark.createDataFrame([(1, 1.0), (2, 2.0)], "movie_id long, rating double")
    films = spark.createDataFrame([(str(i + 1), v) for i, v in enumerate(votes)], "movie_id string, vote_average string")
    corr = ratings.vote_correlation(events, films).first().corr
    assert corr == pytest.approx(1.0) if defined else corr is None


def test_inferred_csv_is_int_double_or_text(spark, tmp):
    with open(f"{tmp}/a.csv", "w") as f:
        f.write('i,l,d,t,b,s\n1,3000000000,2020-01-02,2020-01-02 03:04:05,true,""\n2,4,2021-01-02,2021-01-02 03:04:05,false,x\n')
    df = read_csv_inferred(spark, f"{tmp}/a.csv")
    assert [t for _, t in df.dtypes] == ["int", "double", "string", "string", "string", "string"]
    assert df.first().s == ""


def test_inferred_numbers_are_decimal_or_nan(spark, tmp):
    columns = {"d": ["1d", "2f"], "hex": ["0x1F", "1"], "inf": ["Infinity", "1"], "nan": ["NaN", "1"], "big": ["2147483648", "1"],
               "exp": ["1e3", "-.5"], "int": ["+7", "-2147483648"], "none": ["", ""], "a.b": ["1", ""], "pad": [" 1", "2"]}
    with open(f"{tmp}/a.csv", "w") as f:
        f.write("\n".join([",".join(columns), *map(",".join, zip(*columns.values(), strict=True))]) + "\n")
    df = read_csv_inferred(spark, f"{tmp}/a.csv")
    assert dict(df.dtypes) == {"d": "string", "hex": "string", "inf": "string", "nan": "double", "big": "double",
                               "exp": "double", "int": "int", "none": "string", "a.b": "int", "pad": "string"}
    assert df.first()["exp"] == 1000.0


def test_json_without_a_key_anywhere(spark, tmp):
    with open(f"{tmp}/a.json", "w") as f:
        f.write('[\n{"title": "A", "year": 2011}\n]')
    assert len(docs.ingest_docs(spark, f"{tmp}/a.json", f"{tmp}/table").columns) == 10
    assert docs.run_docs_job(spark, f"{tmp}/a.json", f"{tmp}/out").first().n_horror_2011 == 0


def test_training_job_overwrites(spark, sf001, tmp):
    for _ in range(2):
        manifest.run_training_job(spark, f"{sf001}/passengers.parquet", f"{tmp}/model", input_format="parquet", mode="overwrite")
    assert os.path.isdir(f"{tmp}/model/accuracy")


def test_streams_with_their_own_checkpoints_share_a_table(spark, tmp):
    event = "timestamp_ntz'2024-01-01 00:00:00'"
    for i in (1, 2, 3):  # the third repeats the second's event under a new checkpoint
        one = spark.range(1).select(F.lit(min(i, 2)).cast("long").alias("rating_id"), F.lit(1).cast("long").alias("user_id"),
                                    F.lit(1).cast("long").alias("movie_id"), F.lit(4.0).alias("rating"),
                                    F.expr(event).alias("rated_at"), F.expr(event).alias("received_at"))
        one.select(*[F.col(f.name).cast(f.dataType) for f in RATINGS_SCHEMA]).write.parquet(f"{tmp}/in{i}")
        start_counts(spark, f"{tmp}/in{i}", f"{tmp}/table", f"{tmp}/totals", f"{tmp}/checkpoint{i}").awaitTermination()
    assert sorted(r.rating_id for r in ratings.ratings_table(spark, f"{tmp}/table").read().collect()) == [1, 2]
    assert latest_totals(spark, f"{tmp}/totals").first().n_events == 2


def test_a_version_is_published_once(spark, tmp):
    table = ratings.ratings_table(spark, f"{tmp}/table")
    none = spark.createDataFrame([], RATINGS_SCHEMA)
    table.append(none, "a", after=0)
    with pytest.raises(CommitConflict):
        table.append(none, "b", after=0)
    assert table.append(none, "a", after=0) == "a"  # published already
    table.append(none, "c")
    assert table.version() == 2 and not table.has_commit("b") and table.has_commit("c")


def test_merges_at_the_same_time_insert_an_event_once(spark, sf001, tmp):
    rows = spark.read.parquet(f"{sf001}/ratings.parquet")
    parts = [rows.where("rating_id % 3 <> 0"), rows.where("rating_id % 3 <> 1"), rows]
    with ThreadPoolExecutor(3) as pool:
        inserted = list(pool.map(lambda part: ratings.merge_deliveries(spark, part, f"{tmp}/table").count(), parts))
    ids = ratings.ratings_table(spark, f"{tmp}/table").read().select("rating_id")
    assert ids.count() == ids.distinct().count() == rows.select("rating_id").distinct().count() == sum(inserted)
