"""Feature vectors, a random-forest classifier and its evaluation, on Spark MLlib.

Training and scoring run on the executors: the forest learner aggregates split
statistics per tree node in distributed jobs and only grows the trees on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = "features"


def assemble(df: DataFrame, features: Sequence[str], keep: Sequence[str],
             skip_invalid: bool = False) -> DataFrame:
    """``keep`` columns plus ``features``, an array of doubles in list order.

    A null or NaN feature fails the job, or with ``skip_invalid`` drops the row.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES,
                                handleInvalid="skip" if skip_invalid else "error")
    vec = assembler.transform(df.select(*keep, *[c for c in features if c not in keep]))
    return vec.select(*keep, vector_to_array(F.col(FEATURES)).alias(FEATURES))


def check_features(features: Sequence[str], label: str, excluded: Sequence[str] = ()) -> None:
    """Reject a label or an id listed among the features before any fitting starts."""
    bad = [c for c in features if c == label or c in excluded]
    if bad:
        raise ValueError(f"not allowed as features: {bad}")
    if not features:
        raise ValueError("at least one feature is needed")


# Rows per partition of the training input; see ``stable_layout``.
TRAIN_ROWS_PER_PARTITION = 500_000


def stable_layout(df: DataFrame, key: str) -> DataFrame:
    """Lay rows out by a function of their key alone: hash-partitioned on ``key`` into a
    number of partitions set by the row count, sorted within each partition.

    MLlib's bootstrap samples and split candidates are drawn per partition, so a seeded
    forest is only reproducible when the rows fall into the same partitions in the
    same order; this makes that independent of file splits and session settings.
    """
    n = df.count()
    parts = max(1, -(-n // TRAIN_ROWS_PER_PARTITION))
    return df.repartition(parts, key).sortWithinPartitions(key)


def fit_forest(train: DataFrame, features: Sequence[str], label: str, seed: int,
               excluded: Sequence[str] = (), num_trees: int = 20, max_depth: int = 5,
               max_bins: int = 32, min_instances_per_node: int = 1,
               feature_subset: str = "auto", key: str | None = None) -> PipelineModel:
    """Random forest for classification (Gini impurity) on ``features``, seeded.

    Other settings are Spark's defaults. With ``key``, the training rows are first laid out by ``stable_layout`` so that the same
    seed gives the same forest in any session.
    """
    check_features(features, label, excluded)
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="error")
    forest = RandomForestClassifier(
        labelCol=label, featuresCol=FEATURES, numTrees=num_trees, maxDepth=max_depth,
        maxBins=max_bins, impurity="gini", seed=seed,
        minInstancesPerNode=min_instances_per_node, featureSubsetStrategy=feature_subset,
    )
    rows = train.withColumn(label, F.col(label).cast("double"))
    if key is not None:
        rows = stable_layout(rows, key)
    rows = rows.persist()  # the fit passes over them once per tree level
    try:
        return Pipeline(stages=[assembler, forest]).fit(rows)
    finally:
        rows.unpersist()


def feature_importances(spark, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """``feature, importance`` of a fitted forest (importances sum to 1)."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(features, [float(v) for v in imp])),
                                 "feature string, importance double")


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, ``probability`` of class 1 and ``prediction`` (1.0 or 0.0)."""
    scored = model.transform(rows)
    return scored.select(
        *keep,
        vector_to_array(F.col("probability")).getItem(1).alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def accuracy_summary(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: ``n_test``, ``accuracy`` (share predicted right) and ``majority_rate``
    (share of the more common label). No row for an empty input."""
    y = F.col(label).cast("double")
    pos = F.avg(y)
    out = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col(prediction).cast("double") == y).cast("double")).alias("accuracy"),
        F.greatest(pos, F.lit(1.0) - pos).alias("majority_rate"),
    )
    return out.filter(F.col("n_test") > 0)
