import numpy as np
import pytest

from marquee.operators.regression import least_squares
from marquee.plans import catalog


def terms(df):
    rows = df.collect()
    return {r.term: r.coefficient for r in rows}, rows[0].n_records, rows[0].r_squared


def test_exact_line(spark):
    df = spark.createDataFrame([(float(x), float(z), 3.0 + 2 * x - 5 * z) for x, z in [(0, 1), (1, 0), (2, 2), (3, 7)]], "x double, z double, y double")
    found, n, r2 = terms(least_squares(df, "y", ["x", "z"]))
    assert found == pytest.approx({"intercept": 3.0, "x": 2.0, "z": -5.0}) and n == 4 and r2 == pytest.approx(1.0)


@pytest.mark.parametrize("rows", [[], [(1.0, 2.0, 3.0)], [(1.0, 2.0, 3.0), (2.0, 4.0, 1.0), (3.0, 6.0, 2.0), (5.0, 10.0, 2.0)],
                                  [(1.0, 7.0, 3.0), (2.0, 7.0, 1.0), (3.0, 7.0, 9.0)]])
def test_no_single_solution(spark, rows):
    found, n, r2 = terms(least_squares(spark.createDataFrame(rows, "x double, z double, y double"), "y", ["x", "z"]))
    assert set(found.values()) == {None} and n == len(rows) and r2 is None


def test_constant_target(spark):
    found, _, r2 = terms(least_squares(spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (5.0, 4.0)], "x double, y double"), "y", ["x"]))
    assert found == pytest.approx({"intercept": 4.0, "x": 0.0}) and r2 is None


def test_catalog_revenue_matches_a_direct_solution(spark, sf001):
    rows = catalog.complete_records(spark, sf001).select("revenue", *catalog.REVENUE_TERMS).toPandas().to_numpy(float)
    x = np.column_stack([np.ones(len(rows)), rows[:, 1:]])
    scale = np.abs(x).max(0)
    direct, *_ = np.linalg.lstsq(x / scale, rows[:, 0], rcond=None)
    found, n, r2 = terms(catalog.revenue_regression(spark, sf001))
    assert n == len(rows) and list(found.values()) == pytest.approx((direct / scale).tolist(), rel=1e-6)
    error = rows[:, 0] - x @ (direct / scale)
    assert r2 == pytest.approx(1 - (error**2).sum() / ((rows[:, 0] - rows[:, 0].mean()) ** 2).sum(), rel=1e-6)
