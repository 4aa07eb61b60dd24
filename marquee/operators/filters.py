"""Row filters. All are native predicates, so Catalyst pushes them to the scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Rows where every ``column = literal`` holds; a null never matches."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose text holds ``text`` anywhere (case-sensitive substring)."""
    return df.filter(F.col(column).contains(text))


def rows_where_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null (NaN is a value, not null)."""
    return df.filter(F.col(column).isNull())


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null, or a NaN in a floating-point column, in ``subset``
    (all columns by default). Applying it twice changes nothing."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows, by ``order_by`` when given (planned as a top-k)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
