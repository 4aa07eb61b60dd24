"""Reproducible sampling and train/test splits from keyed draws.

``randomSplit`` and ``sample`` depend on partitioning, so a rerun on another cluster or
after repartitioning can move rows. Here membership depends only on the seed and the
row's key, and a row keeps its side when other rows are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.draws import keyed_uniform


def keyed_sample(df: DataFrame, key: str | Column, fraction: float, seed: int) -> DataFrame:
    """Rows whose keyed draw is below ``fraction``; equal keys are kept together."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.filter(keyed_uniform(key, seed) < F.lit(fraction))


def keyed_side(key: str | Column, seed: int, train_share: float = 0.7) -> Column:
    """``train`` when the keyed draw is below ``train_share``, else ``test``."""
    return F.when(keyed_uniform(key, seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def keyed_split(df: DataFrame, key: str, seed: int, train_share: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive train and test sides of ``df``."""
    side = keyed_side(key, seed, train_share)
    return df.filter(side == "train"), df.filter(side == "test")
