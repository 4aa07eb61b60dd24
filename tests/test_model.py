import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from marquee.operators import model
from marquee.plans import manifest


def made_up_rows(spark, n=600):
    # Invented rows: the label follows the first feature, with some noise.
    return spark.range(n).select(
        F.col("id").alias("passenger_id"),
        (F.col("id") % 3 + 1).cast("int").alias("pclass"),
        (F.col("id") % 70).cast("double").alias("age"),
        (F.col("id") % 4).cast("int").alias("sib_sp"),
        (F.col("id") % 3).cast("int").alias("parch"),
        ((F.col("id") * 7) % 100).cast("double").alias("fare"),
    ).withColumn("survived", F.when((F.col("pclass") == 1) | (F.col("passenger_id") % 11 == 0), 1).otherwise(0))


def test_leaked_label_or_id_is_rejected(spark):
    rows = made_up_rows(spark)
    with pytest.raises(ValueError):
        model.fit_forest(rows, ["pclass", "survived"], "survived", 1)
    with pytest.raises(ValueError):
        manifest.fit_survival_forest(rows, ["pclass", "passenger_id"])


def test_forest_beats_majority_on_held_out_rows(spark):
    rows = made_up_rows(spark)
    from marquee.operators.sampling import keyed_split

    train, test = keyed_split(rows, "passenger_id", 42)
    forest = manifest.fit_survival_forest(train)
    scored = model.score(forest, test, ["passenger_id", "survived"])
    s = model.accuracy_summary(scored, "survived").first()
    assert s.accuracy >= s.majority_rate and s.n_test == test.count()
    ev = MulticlassClassificationEvaluator(labelCol="survived", predictionCol="prediction", metricName="accuracy")
    assert s.accuracy == pytest.approx(ev.evaluate(scored.drop("probability").withColumn("survived", F.col("survived").cast("double"))))
    probs = [r.probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    imp = model.feature_importances(spark, forest, manifest.FEATURES).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)


def test_empty_test_side_gives_no_row(spark):
    scored = spark.createDataFrame([], "survived int, prediction double")
    assert model.accuracy_summary(scored, "survived").count() == 0


def test_assemble_fails_on_null_and_skips_when_asked(spark):
    df = spark.createDataFrame([(1, 0, 1.0, 2.0), (2, 1, float("nan"), 1.0), (3, 0, None, 3.0)],
                               "id long, y int, a double, b double")
    with pytest.raises(Exception):
        model.assemble(df, ["a", "b"], ["id", "y"]).collect()
    kept = model.assemble(df, ["a", "b"], ["id", "y"], skip_invalid=True).collect()
    assert [(r.id, r.features) for r in kept] == [(1, [1.0, 2.0])]


def test_training_job_on_sf001(spark, sf001, tmp):
    res = manifest.run_training_job(spark, f"{sf001}/passengers.parquet", tmp, input_format="parquet").first()
    assert res.accuracy >= res.majority_rate
    with open(next((f"{tmp}/accuracy/{f}" for f in __import__("os").listdir(f"{tmp}/accuracy")
                    if f.startswith("part-")))) as fh:
        assert fh.read().startswith("Accuracy: ")


def test_seeded_forest_ignores_input_partitioning(spark):
    rows = made_up_rows(spark)
    a = model.feature_importances(spark, manifest.fit_survival_forest(rows.coalesce(1)), manifest.FEATURES)
    b = model.feature_importances(spark, manifest.fit_survival_forest(rows.repartition(7)), manifest.FEATURES)
    assert [r.importance for r in a.collect()] == [r.importance for r in b.collect()]
