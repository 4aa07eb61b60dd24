"""Least squares in one pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Features count as dependent when an eigenvalue of their correlation matrix is below this.
DEPENDENT = 1e-11


def least_squares(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """``term, coefficient, n_records, r_squared``: ``target`` as an intercept plus a
    multiple of each feature, with the smallest sum of squared errors.

    One aggregate gathers means and covariances; only that small matrix reaches the
    caller, however many rows there are. Coefficients are null when the features, or too
    few rows, allow more than one solution; ``r_squared`` also when the target is constant.
    No column may hold a null.
    """
    names = [*features, target]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    row = df.select(*[F.col(c).cast("double").alias(c) for c in names]).agg(
        F.count(F.lit(1)),
        *[F.avg(c) for c in names],
        *[F.max(c) > F.min(c) for c in names],
        *[F.covar_pop(names[i], names[j]) for i, j in pairs],
    ).first()
    k = len(names)
    n, means, varies = row[0], row[1:1 + k], row[1 + k:1 + 2 * k]
    coefficients, r_squared = [None] * k, None
    if n and all(varies[:-1]):
        cov = np.zeros((k, k))
        for (i, j), value in zip(pairs, row[1 + 2 * k:], strict=True):
            cov[i, j] = cov[j, i] = value
        spread = np.sqrt(np.diag(cov)[:-1])
        related = cov[:-1, :-1] / np.outer(spread, spread)
        if np.isfinite(cov).all() and np.linalg.eigvalsh(related)[0] > DEPENDENT:
            slopes = np.linalg.solve(related, cov[:-1, -1] / spread) / spread
            coefficients = [float(means[-1] - slopes @ np.array(means[:-1])), *slopes.tolist()]
            if varies[-1]:
                r_squared = float(slopes @ cov[:-1, -1] / cov[-1, -1])
    rows = [(term, c, n, r_squared) for term, c in zip(["intercept", *features], coefficients, strict=True)]
    return df.sparkSession.createDataFrame(rows, "term string, coefficient double, n_records long, r_squared double")
