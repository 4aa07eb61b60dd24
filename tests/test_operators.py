import pytest
from pyspark.sql import functions as F

from helpers import bag
from marquee.operators.correlation import correlation_matrix
from marquee.operators.filters import drop_incomplete, filter_equals, rows_where_null
from marquee.operators.profile import (
    count_rows,
    describe_mixed,
    describe_text,
    distinct_values,
    null_count,
    null_profile,
    repeated_rows,
)
from marquee.operators.sampling import keyed_sample, keyed_split
from marquee.operators.topk import top_k


def test_null_profile_counts_nulls_not_nan(spark):
    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 1.0), (None, 3.0)], "x double, y double")
    got = {r.column_name: (r.position, r.null_count) for r in null_profile(df).collect()}
    assert got == {"x": (1, 1), "y": (2, 0)}
    assert drop_incomplete(df).count() == 1
    assert drop_incomplete(drop_incomplete(df)).count() == 1
    assert rows_where_null(df, "x").count() == 1


def test_null_profile_of_empty_table_is_zeros(spark):
    df = spark.createDataFrame([], "a string, b int")
    assert sorted(tuple(r) for r in null_profile(df).collect()) == [("a", 1, 0), ("b", 2, 0)]
    assert count_rows(df).first()[0] == 0


def test_null_count_of_missing_column_is_zero(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert null_count(df, "weight").first().null_count == 0


def test_describe_text_mixed_strings(spark):
    df = spark.createDataFrame([("10",), ("PC 1",), ("30",), (None,)], "t string")
    r = describe_text(df).first()
    assert (r.n_nonnull, r.mean, r.min_value, r.max_value) == (3, 20.0, "10", "PC 1")
    assert r.stddev == pytest.approx(14.142135623730951)


def test_describe_mixed_nan_and_text(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, None)], "x double, t string")
    rows = {r.column_name: r for r in describe_mixed(df).collect()}
    assert rows["x"].n_nonnull == 2 and rows["x"].mean != rows["x"].mean
    assert rows["x"].max_num != rows["x"].max_num and rows["x"].min_num == 1.0
    assert rows["t"].min_text == "a" and rows["t"].max_text == "b" and rows["t"].mean is None


def test_distinct_values_keep_null(spark):
    df = spark.createDataFrame([("S",), ("C",), (None,), ("S",), ("s",)], "e string")
    assert bag(distinct_values(df, "e").collect()) == bag([("S",), ("C",), (None,), ("s",)])


def test_repeated_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y"), (3, "y"), (3, "y")], "a int, b string")
    assert bag(repeated_rows(df, ["a", "b"]).collect()) == bag([(1, None, 2), (3, "y", 3)])


def test_repeated_rows_survive_hash_collisions(spark):
    # ("a", null) and (null, "a") hash alike (a null adds nothing to the row hash) but
    # are different rows.
    df = spark.createDataFrame([("a", None), (None, "a"), ("b", "b"), ("b", "b")], "x string, y string")
    from pyspark.sql import functions as F

    hashes = df.select(F.xxhash64("x", "y").alias("h")).collect()
    assert hashes[0].h == hashes[1].h
    assert bag(repeated_rows(df, ["x", "y"]).collect()) == bag([("b", "b", 2)])


def test_correlation_constant_column_and_diagonal(spark):
    df = spark.createDataFrame([(float(i), 1.0, 2.0 * i) for i in range(5)], "x double, y double, z double")
    m = {(r.col_x, r.col_y): r.corr for r in correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert len(m) == 9
    assert m[("x", "x")] == m[("y", "y")] == 1.0
    assert m[("x", "y")] is None and m[("y", "z")] is None
    assert m[("x", "z")] == pytest.approx(1.0) and m[("z", "x")] == m[("x", "z")]


def test_correlation_agrees_with_mllib(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    df = spark.range(200).select(F.sin("id").alias("a"), F.cos(F.col("id") * 3).alias("b"),
                                 (F.col("id") % 7).cast("double").alias("c"))
    ours = {(r.col_x, r.col_y): r.corr for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    vec = VectorAssembler(inputCols=["a", "b", "c"], outputCol="v").transform(df)
    mat = Correlation.corr(vec, "v").first()[0].toArray()
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            assert ours[(x, y)] == pytest.approx(mat[i][j], abs=1e-12)


def test_adaptive_execution_splits_a_hot_key(spark):
    # Made-up rows: one key, the same row again and again.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        left = spark.range(0, 60_000, 1, 12).selectExpr("if(id < 50000, 1, id) AS k", "uuid() AS v")
        got = left.join(spark.range(0, 60_000).selectExpr("id AS k", "id AS w"), "k").selectExpr("count(v)", "max(w)")
        assert got.collect()[0][0] == 60_000
        assert "skew=true" in got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in settings:
            spark.conf.unset(k)


def test_top_k_orders_ties_and_handles_empty(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), (None, 3), ("c", 1)], "t string, n int")
    got = top_k(df, [F.col("n").desc(), F.col("t").asc_nulls_last()], 3).collect()
    assert [(r.rank, r.t) for r in got] == [(1, "a"), (2, "b"), (3, None)]
    empty = spark.createDataFrame([], "t string, n int")
    assert top_k(empty, [F.col("n").desc()], 3).count() == 0


def test_keyed_split_is_disjoint_exhaustive_and_stable(spark):
    df = spark.range(3000).withColumnRenamed("id", "pid")
    train, test = keyed_split(df, "pid", 42, 0.7)
    a, b = {r.pid for r in train.collect()}, {r.pid for r in test.collect()}
    assert not a & b and len(a | b) == 3000
    assert abs(len(a) / 3000 - 0.7) < 3 * (0.21 / 3000) ** 0.5
    bigger = spark.range(6000).withColumnRenamed("id", "pid").repartition(7)
    train2, _ = keyed_split(bigger, "pid", 42, 0.7)
    assert {r.pid for r in train2.filter("pid < 3000").collect()} == a


def test_keyed_sample_keeps_copies_together(spark):
    df = spark.createDataFrame([(str(i % 500), i) for i in range(2000)], "key string, n int")
    kept = keyed_sample(df, "key", 0.2, 1)
    per_key = kept.groupBy("key").count().collect()
    assert all(r["count"] == 4 for r in per_key)
    assert 0.2 - 3 * (0.16 / 500) ** 0.5 < len(per_key) / 500 < 0.2 + 3 * (0.16 / 500) ** 0.5


def test_filter_equals_never_matches_null(spark):
    df = spark.createDataFrame([(2011, "Horror"), (2011, "horror"), (None, "Horror"), (2011, None)],
                               "year long, genre string")
    assert filter_equals(df, {"year": 2011, "genre": "Horror"}).count() == 1


def test_vote_correlation_edge_cases(spark):
    from marquee.plans.ratings import vote_correlation
    from marquee.sources import CATALOG_TEXT_SCHEMA, RATINGS_SCHEMA

    empty_r = spark.createDataFrame([], RATINGS_SCHEMA)
    empty_c = spark.createDataFrame([], CATALOG_TEXT_SCHEMA)
    assert tuple(vote_correlation(empty_r, empty_c).first()) == (0, None)
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    cat = spark.createDataFrame([("1",) + (None,) * 8 + ("7.0",) + (None,) * 5,
                                 (" 2 ",) + (None,) * 8 + ("5.0",) + (None,) * 5], CATALOG_TEXT_SCHEMA)
    r = spark.createDataFrame([(1, 1, 1, 4.0, t, t), (2, 1, 1, 5.0, t, t), (3, 1, 2, 1.0, t, t), (4, 1, 9, 2.0, t, t)],
                              RATINGS_SCHEMA)
    row = vote_correlation(r, cat).first()
    # Pairs: (4, 7), (5, 7), (1, 5); film 9 has no catalog record.
    xs, ys = [4.0, 5.0, 1.0], [7.0, 7.0, 5.0]
    mx, my = sum(xs) / 3, sum(ys) / 3
    cov = sum((a - mx) * (b - my) for a, b in zip(xs, ys))
    want = cov / (sum((a - mx) ** 2 for a in xs) * sum((b - my) ** 2 for b in ys)) ** 0.5
    assert row.n_pairs == 3 and abs(row.corr - want) < 1e-12
    constant = spark.createDataFrame([(1, 1, 1, 4.0, t, t), (2, 1, 1, 4.0, t, t)], RATINGS_SCHEMA)
    assert vote_correlation(constant, cat).first().corr is None
