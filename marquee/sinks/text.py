"""Text writers: one value per line, and ``name: value`` report lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text_column(
    df: DataFrame, column: str | Column, path: str, mode: str = "errorifexists"
) -> None:
    """One line per row holding the value as text; null becomes an empty line.

    A value holding a newline spans several lines, as in any line-oriented file.
    """
    c = F.col(column) if isinstance(column, str) else column
    df.select(F.coalesce(c.cast("string"), F.lit("")).alias("value")).write.mode(
        mode
    ).text(path)


def report_lines(df: DataFrame, name_col: str, value_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``name: value`` lines, one per row, beside the ``keep`` columns."""
    return df.select(
        *keep,
        F.concat_ws(": ", F.col(name_col), F.col(value_col).cast("string")).alias("line"),
    )


def write_report(
    df: DataFrame, path: str, mode: str = "errorifexists", ordered_by: str | None = None
) -> None:
    """Write a small report as text lines, in one file.

    ``df`` has one column of lines, plus ``ordered_by`` when their order matters.
    Reports are a handful of lines (a count, one line per column of a profiled table),
    so a single file is the right shape.
    """
    line = [c for c in df.columns if c != ordered_by][0]
    one = df.coalesce(1)
    if ordered_by is not None:
        # One partition sorted in place: no range-partitioning pass for a few lines.
        one = one.sortWithinPartitions(ordered_by)
    one.select(F.col(line).cast("string").alias("value")).write.mode(mode).text(path)


def write_scalar_report(df: DataFrame, path: str, label: str | None = None,
                        mode: str = "errorifexists") -> None:
    """A one-row, one-column result as a one-line report: the value, or ``label: value``."""
    value = F.col(df.columns[0]).cast("string")
    line = F.concat_ws(": ", F.lit(label), value) if label else value
    write_report(df.select(line.alias("line")), path, mode)


def write_by_format(
    df: DataFrame, path: str, fmt: str, mode: str = "errorifexists"
) -> None:
    """Pick the sink by format name: ``csv`` (with a header) or ``text``.

    A text sink takes one column; any other format is rejected.
    """
    from marquee.sinks.csv import write_csv

    if fmt == "csv":
        write_csv(df, path, mode=mode)
    elif fmt in ("text", "txt"):
        if len(df.columns) != 1:
            raise ValueError("a text sink takes exactly one column")
        write_text_column(df, df.columns[0], path, mode=mode)
    else:
        raise ValueError(f"unknown output format {fmt!r}; use 'csv' or 'text'")
