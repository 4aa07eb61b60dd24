"""Top-k rows under a total order.

``orderBy(...).limit(k)`` is planned as ``TakeOrderedAndProject``: each task keeps its
own k best rows and only those reach the final merge, so the cost is one scan and the
memory is k rows per task, whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, with their 1-based position as ``rank``."""
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    # At most k rows reach this window.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
