"""Running a caller's own Python code on the executors, in Arrow batches.

Each function is wrapped in an Arrow UDF: rows travel to the Python workers in Arrow
record batches, not one at a time. Prefer the native column expressions in
``marquee.functions`` wherever they can express the rule; they stay in the JVM and
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def _elementwise(fn: Callable, arrow_type: pa.DataType):
    """``fn`` over every value that isn't null; NaN is a value."""
    def apply(column: pa.Array) -> pa.Array:
        return pa.array([None if v is None else fn(v) for v in column.to_pylist()], arrow_type)
    return apply


def map_values(df: DataFrame, column: str, fn: Callable, out: str,
               return_type: T.DataType = T.DoubleType(), keep: list[str] | None = None,
               vectorized: bool = False) -> DataFrame:
    """Apply ``fn`` to every non-null value of ``column``; null stays null.

    With ``vectorized``, ``fn`` takes and returns a whole pandas Series (one Arrow
    batch) instead of one value, and handles nulls itself.
    """
    if vectorized:
        udf = F.pandas_udf(fn, return_type)
    else:
        udf = F.arrow_udf(_elementwise(fn, to_arrow_type(return_type)), return_type)
    cols = keep if keep is not None else df.columns
    return df.select(*cols, udf(F.col(column)).alias(out))


def filter_values(df: DataFrame, column: str, predicate: Callable, deterministic: bool = True) -> DataFrame:
    """Keep the rows whose ``column`` value ``predicate`` accepts; a false or null
    answer, or a null value, drops the row. Mark random predicates non-deterministic so
    Spark does not re-evaluate or reorder them."""
    udf = F.arrow_udf(_elementwise(lambda v: bool(predicate(v)), pa.bool_()), T.BooleanType())
    if not deterministic:
        udf = udf.asNondeterministic()
    return df.filter(udf(F.col(column)))
