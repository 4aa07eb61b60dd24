"""Choosing a survival model by cross-validation.

Unlike the plain training job this uses every manifest row, text features too. What is
missing is filled with the train rows' median or commonest value. Forests of several
depths are compared by five-fold cross-validation within the train rows; only the chosen
one meets the test rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import keyed_uniform
from marquee.operators.model import accuracy_summary, stable_layout
from marquee.operators.sampling import keyed_split
from marquee.plans.manifest import ID, LABEL, SEED, TRAIN_SHARE, manifest
from marquee.session import land, scratch_path

NUMBERS = ["pclass", "age", "sib_sp", "parch", "fare"]
TEXTS = ["sex", "embarked"]
DEPTHS = (3, 5, 8)
FOLDS = 5
RESULT = "max_depth int, cv_accuracy double, chosen boolean, test_accuracy double, n_test long, majority_rate double"


def select_depth(rows: DataFrame, model_path: str, depths: Sequence[int] = DEPTHS, seed: int = SEED) -> DataFrame:
    """One row per depth with its mean accuracy over the folds; the chosen one (the
    smaller of equals) also with its accuracy on the test rows. Its fitted model, which
    fills gaps by itself, is saved at ``model_path``.

    A table too small to have rows in every fold and in the test side gives no row.
    """
    rows = rows.select(ID, F.col(LABEL).cast("double").alias(LABEL), *[F.col(c).cast("double").alias(c) for c in NUMBERS], *TEXTS)
    train, test = keyed_split(rows, ID, seed, TRAIN_SHARE)
    # another seed than the split's, so that folds don't follow from it
    fold = F.floor(keyed_uniform(ID, seed + 1) * FOLDS).cast("int")
    train = land(stable_layout(train.withColumn("fold", fold), ID), "survival-train")
    if train.select("fold").distinct().count() < FOLDS or test.isEmpty():
        return rows.sparkSession.createDataFrame([], RESULT)

    forest = RandomForestClassifier(labelCol=LABEL, featuresCol="features", seed=seed)
    filled, indexed = [f"{c}_filled" for c in NUMBERS], [f"{c}_index" for c in TEXTS]
    common = train.agg(*[F.mode(c).alias(c) for c in TEXTS]).first().asDict()
    common = {c: v or "" for c, v in common.items()}
    steps = Pipeline(stages=[
        Imputer(strategy="median", inputCols=NUMBERS, outputCols=filled),
        StringIndexer(inputCols=TEXTS, outputCols=indexed, handleInvalid="keep"),
        VectorAssembler(inputCols=[*filled, *indexed], outputCol="features"),
        forest,
    ])
    search = CrossValidator(
        estimator=steps, estimatorParamMaps=ParamGridBuilder().addGrid(forest.maxDepth, sorted(depths)).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol=LABEL, metricName="accuracy"), foldCol="fold", numFolds=FOLDS, parallelism=len(depths))
    found = search.fit(train.fillna(common))
    found.bestModel.write().save(model_path)
    best = max(range(len(depths)), key=lambda i: found.avgMetrics[i])
    n_test, accuracy, majority = accuracy_summary(found.bestModel.transform(test.fillna(common)), LABEL).first()
    return rows.sparkSession.createDataFrame(
        [(d, float(a), i == best, accuracy if i == best else None, n_test, majority)
         for i, (d, a) in enumerate(zip(sorted(depths), found.avgMetrics, strict=True))], RESULT)


def survival_model_selection(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    return select_depth(manifest(spark, folder), model_path or scratch_path(spark, "survival-model"))
