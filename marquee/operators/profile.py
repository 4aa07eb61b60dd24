"""Table profiles: row counts, null counts, summary statistics, distinct values.

Each profile is a single aggregate over the table, whatever its width: the per-column
results are gathered as an array of structs in one pass (partial aggregation on every
task, a one-row merge at the end) and unpacked with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.numbers import parse_number

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def _per_column(df: DataFrame, cells: list[Column]) -> DataFrame:
    return df.agg(F.array(*cells).alias("_cells")).select(F.inline("_cells"))


def count_rows(df: DataFrame, name: str = "n_records") -> DataFrame:
    """One row: the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_matching(df: DataFrame, predicate: Column, name: str) -> DataFrame:
    """One row: the number of rows for which ``predicate`` is true."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def match_share(df: DataFrame, predicate: Column, total: str, matching: str,
                share: str = "share", scale: float = 1.0) -> DataFrame:
    """One row: all rows, matching rows and ``scale * matching / all`` (null if empty)."""
    n = F.count(F.lit(1))
    k = F.count_if(F.coalesce(predicate, F.lit(False)))
    return df.agg(
        n.alias(total),
        k.alias(matching),
        (F.lit(scale) * F.try_divide(k.cast("double"), n.cast("double"))).alias(share),
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, position, null_count`` for every column, in table order.

    NaN is a value, not null; an empty table gives zeros.
    """
    names = list(columns) if columns else df.columns
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.count_if(df[name].isNull()).alias("null_count"),
        )
        for i, name in enumerate(names)
    ]
    return _per_column(df, cells)


def null_count(df: DataFrame, column: str) -> DataFrame:
    """One row: the null count of ``column``; a column the table lacks counts 0."""
    if column not in df.columns:
        return df.sparkSession.createDataFrame([(column, 0)], "column_name string, null_count bigint")
    return df.agg(F.lit(column).alias("column_name"),
                  F.count_if(df[column].isNull()).alias("null_count"))


def describe_text(df: DataFrame) -> DataFrame:
    """Summary of text columns: ``column_name, n_nonnull, mean, stddev, min_value,
    max_value``. Mean and sample stddev cover the values that parse as numbers; min and
    max compare text in code-point order."""
    cells = []
    for name in df.columns:
        c = df[name]
        x = parse_number(c)
        cells.append(F.struct(
            F.lit(name).alias("column_name"),
            F.count(c).alias("n_nonnull"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"),
            F.min(c.cast("string")).alias("min_value"),
            F.max(c.cast("string")).alias("max_value"),
        ))
    return _per_column(df, cells)


def describe_mixed(df: DataFrame) -> DataFrame:
    """Summary of a typed table: ``column_name, n_nonnull, mean, stddev, min_num,
    max_num, min_text, max_text``.

    Numeric columns get numeric min and max (NaN ranks above every number and makes
    mean and stddev NaN); text columns get code-point min and max, and a mean and
    stddev over the values that parse as numbers. Other types are left out.
    """
    cells = []
    for f in df.schema.fields:
        c = df[f.name]
        if isinstance(f.dataType, _NUMERIC):
            x = c.cast("double")
            lo, hi = F.min(x), F.max(x)
            tlo = thi = F.lit(None).cast("string")
        elif isinstance(f.dataType, T.StringType):
            x = parse_number(c)
            lo = hi = F.lit(None).cast("double")
            tlo, thi = F.min(c), F.max(c)
        else:
            continue
        cells.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.count(c).alias("n_nonnull"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"),
            lo.alias("min_num"),
            hi.alias("max_num"),
            tlo.alias("min_text"),
            thi.alias("max_text"),
        ))
    return _per_column(df, cells)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, n_nonnull, mean, stddev, min_value, max_value`` for numeric
    columns, as doubles; nulls are skipped."""
    cells = []
    for name in columns:
        x = df[name].cast("double")
        cells.append(F.struct(
            F.lit(name).alias("column_name"),
            F.count(x).alias("n_nonnull"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"),
            F.min(x).alias("min_value"),
            F.max(x).alias("max_value"),
        ))
    return _per_column(df, cells)


def unparseable_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: non-null values and non-null values that do not parse as numbers."""
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(df[name]).alias("n_nonnull"),
            F.count_if(df[name].isNotNull() & parse_number(df[name]).isNull()).alias("n_unparseable"),
        )
        for name in columns
    ]
    return _per_column(df, cells)


def distinct_values(df: DataFrame, column: str | Column) -> DataFrame:
    """Distinct values of one column, null included as one value.

    Planned as a hash aggregate with a partial step on every task, so even a column
    with a handful of values shuffles only a handful of rows per task.
    """
    c = F.col(column) if isinstance(column, str) else column
    return df.select(c).distinct()


def repeated_rows(df: DataFrame, keep: Sequence[str], count_name: str = "n_copies") -> DataFrame:
    """Rows that occur more than once (all columns equal, nulls equal to nulls), once
    each, with ``keep`` columns and the number of copies.

    Grouping by every column would shuffle every whole row. Instead a 64-bit hash of
    the row is counted first (eight bytes per row, partially combined on each task),
    and only rows whose hash occurs twice or more are grouped exactly. Copies always
    share a hash, so none is missed; a hash collision only adds a candidate, which the
    exact grouping then drops.
    """
    row_hash = F.xxhash64(*[df[c] for c in df.columns]).alias("_row_hash")
    repeated_hashes = (
        df.select(row_hash).groupBy("_row_hash").count().filter(F.col("count") > 1).select("_row_hash")
    )
    candidates = df.select("*", row_hash).join(repeated_hashes, "_row_hash", "left_semi").drop("_row_hash")
    return (
        candidates.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
        .select(*keep, count_name)
    )
