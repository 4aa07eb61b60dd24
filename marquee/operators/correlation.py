"""Pearson correlation matrices.

All k*k cells come from one aggregate: k sample deviations and k(k-1)/2 sample
covariances, each partially combined on every task, so the table is read once and only
one row per task is shuffled. A cell is null where a column is constant or fewer than
two rows remain (``try_divide`` turns the division by zero into null under ANSI mode);
the diagonal is 1.0. For wide tables, ``pyspark.ml.stat.Correlation`` scales better in k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``col_x, col_y, corr`` for every ordered pair of ``columns`` over all rows of
    ``df``. Drop incomplete rows first when they should not count."""
    cols = list(columns)
    sd = {c: F.stddev_samp(F.col(c).cast("double")) for c in cols}
    cells = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if i == j:
                value = F.lit(1.0)
            else:
                a, b = (x, y) if i < j else (y, x)
                cov = F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double"))
                value = F.try_divide(cov, sd[a] * sd[b])
            cells.append(F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"),
                                  value.cast("double").alias("corr")))
    return df.agg(F.array(*cells).alias("_cells")).select(F.inline("_cells"))
