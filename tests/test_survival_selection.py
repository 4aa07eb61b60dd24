import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marquee.plans import manifest, survival_selection


def test_chosen_model_is_scored_and_kept(spark, sf001, tmp):
    rows = survival_selection.survival_model_selection(spark, sf001, f"{tmp}/model").orderBy("max_depth").collect()
    assert [r.max_depth for r in rows] == [3, 5, 8]
    best = max(r.cv_accuracy for r in rows)
    chosen = [r for r in rows if r.chosen]
    assert chosen == [next(r for r in rows if r.cv_accuracy == best)]
    assert all((r.test_accuracy is not None) == r.chosen for r in rows)
    assert chosen[0].test_accuracy > chosen[0].majority_rate
    n = manifest.manifest(spark, sf001).count()
    assert chosen[0].n_test / n == pytest.approx(0.3, abs=3 * (0.21 / n) ** 0.5)
    # the saved model fills missing numbers of new rows
    saved = PipelineModel.load(f"{tmp}/model")
    new = manifest.manifest(spark, sf001).limit(5).withColumn("age", F.lit(None).cast("double"))
    assert saved.transform(new.fillna({"embarked": "S"})).filter("prediction IS NOT NULL").count() == 5


def test_too_few_rows(spark, sf001, tmp):
    few = manifest.manifest(spark, sf001).limit(3)
    assert survival_selection.select_depth(few, f"{tmp}/none").count() == 0
