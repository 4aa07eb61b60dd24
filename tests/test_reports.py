import os

from marquee.operators.correlation import correlation_matrix
from marquee.operators.profile import null_profile
from marquee.plans.catalog import write_matrix_report, write_profile_report
from marquee.sinks.text import report_lines, write_report, write_scalar_report


def lines(spark, path):
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        return fh.read().splitlines()


def test_scalar_report_with_and_without_label(spark, tmp):
    df = spark.createDataFrame([(0.75,)], "accuracy double")
    write_scalar_report(df, f"{tmp}/a", label="Accuracy")
    write_scalar_report(df, f"{tmp}/b")
    assert lines(spark, f"{tmp}/a") == ["Accuracy: 0.75"]
    assert lines(spark, f"{tmp}/b") == ["0.75"]


def test_profile_report_keeps_column_order(spark, tmp):
    cols = [f"c{i}" for i in range(12)]
    df = spark.createDataFrame([tuple(None if j == i else j for j in range(12)) for i in range(3)],
                               ", ".join(f"{c} int" for c in cols))
    write_profile_report(null_profile(df), f"{tmp}/r")
    want = [f"c{i}: {1 if i < 3 else 0}" for i in range(12)]
    assert lines(spark, f"{tmp}/r") == want


def test_matrix_report_has_every_cell(spark, tmp):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 1.0), (3.0, 7.0, 2.0)], "a double, b double, c double")
    write_matrix_report(correlation_matrix(df, ["a", "b", "c"]), f"{tmp}/m")
    got = lines(spark, f"{tmp}/m")
    assert len(got) == 9 and got[0] == "a a: 1.0"
    assert {line.split(":")[0] for line in got} == {f"{x} {y}" for x in "abc" for y in "abc"}


def test_report_lines_and_order(spark, tmp):
    df = spark.createDataFrame([("z", 3, 2), ("a", 1, 1)], "name string, n long, pos int")
    write_report(report_lines(df, "name", "n", keep=("pos",)), f"{tmp}/l", ordered_by="pos")
    assert lines(spark, f"{tmp}/l") == ["a: 1", "z: 3"]
