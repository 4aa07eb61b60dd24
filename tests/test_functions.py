from pyspark.sql import functions as F

from marquee.functions import (
    film_number,
    halve_even_square_odd,
    keyed_uniform,
    parity_transform,
    parse_number,
    parse_truncated_int,
)


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_number_accepts_decimal_and_scientific_only(spark):
    values = ["12", " 12 ", "-3.5", "1.5E+07", "+3", ".5", "5.", "abc", "n/a", "", None,
              "7.x", "NaN", "Infinity", "1,000", "\t5", "0x10"]
    got = [r[0] for r in one_col(spark, values).select(parse_number("s")).collect()]
    assert got == [12.0, 12.0, -3.5, 1.5e7, 3.0, 0.5, 5.0, None, None, None, None,
                   None, None, None, None, None, None]


def test_truncated_int_rule(spark):
    values = ["abc", "7.7", "-7.7", "  12  ", "1e3", "", ".5", "5.", "+3", "3000000000", "7.x"]
    got = [r[0] for r in one_col(spark, values).select(parse_truncated_int("s")).collect()]
    assert got == [None, 7, -7, 12, 1000, None, 0, 5, 3, None, None]


def test_film_number(spark):
    values = ["42", " 42 ", "2016-10-14", "0", "1234567890123456789", None, "4 2"]
    got = [r[0] for r in one_col(spark, values).select(film_number("s")).collect()]
    assert got == [42, 42, None, 0, None, None, None]


def test_parity_transform_native_and_python_agree(spark):
    df = spark.range(-3, 10).select(parity_transform("id").alias("v"), "id")
    got = [r.v for r in df.orderBy("id").collect()]
    assert got == [9.0, -1.0, 1.0, 0.0, 1.0, 1.0, 9.0, 2.0, 25.0, 3.0, 49.0, 4.0, 81.0]
    assert [halve_even_square_odd(n) for n in range(-3, 10)] == got
    assert halve_even_square_odd(None) is None


def test_keyed_uniform_ignores_partitioning(spark):
    df = spark.range(0, 5000)
    a = {r.id: r.u for r in df.select("id", keyed_uniform("id", 7).alias("u")).collect()}
    b = {r.id: r.u for r in df.repartition(13).select("id", keyed_uniform("id", 7).alias("u")).collect()}
    assert a == b
    assert all(0.0 <= u < 1.0 for u in a.values())
    other = {r.id: r.u for r in df.select("id", keyed_uniform("id", 8).alias("u")).collect()}
    assert a != other


def test_keyed_uniform_is_uniform(spark):
    n = 20000
    us = sorted(r.u for r in spark.range(n).select(keyed_uniform("id", 42).alias("u")).collect())
    ks = max(max(abs((i + 1) / n - u), abs(i / n - u)) for i, u in enumerate(us))
    assert ks < 1.63 / n ** 0.5


def test_two_keyed_draws_estimate_pi(spark):
    # Two independent draws per id: the share inside the quarter circle times 4.
    df = spark.range(200000).select(
        keyed_uniform("id", 42, "x").alias("x"), keyed_uniform("id", 42, "y").alias("y"))
    share = df.agg(F.avg(((F.col("x") ** 2 + F.col("y") ** 2) < 1).cast("double"))).first()[0]
    assert abs(4 * share - 3.14159) < 0.02


def test_caller_functions_run_on_the_executors(spark):
    from marquee.operators.python_udf import filter_values, map_values

    df = spark.createDataFrame([(n,) for n in [-3, 0, 1, 2, 7, None]], "n long")
    mapped = map_values(df, "n", halve_even_square_odd, "v", keep=["n"]).collect()
    assert [(r.n, r.v) for r in mapped] == [(-3, 9.0), (0, 0.0), (1, 1.0), (2, 1.0), (7, 49.0), (None, None)]

    def halve_all(s):
        return s / 2

    vec = map_values(df, "n", halve_all, "v", keep=["n"], vectorized=True).collect()
    assert [r.v for r in vec][:5] == [-1.5, 0.0, 0.5, 1.0, 3.5] and vec[5].v is None
    kept = filter_values(df, "n", lambda n: n % 2 == 1).collect()
    assert sorted(r.n for r in kept) == [-3, 1, 7]
