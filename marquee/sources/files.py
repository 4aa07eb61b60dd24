"""File readers.

CSV is read with doubled quotes as escapes and quoted newlines kept (``multiLine``).
``multiLine`` makes each file a single task, so large inputs should arrive as many
files; Spark then reads them in parallel. A declared schema skips the inference scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.numbers import NUMBER_PATTERN
from marquee.sources.schemas import CATALOG_TEXT_SCHEMA

# Only an unquoted empty field is null; a quoted empty field stays an empty string.
# The sentinel below never occurs in text files, so no real value is read as null.
_NO_NULL_TEXT = "\u0000"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv_text(
    spark: SparkSession,
    path: str,
    schema: T.StructType = CATALOG_TEXT_SCHEMA,
    multi_line: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """CSV files with a header, every column as text, under a declared schema.

    Quoted commas, doubled quotes and newlines survive; spaces are kept; an unquoted
    empty field is null and a quoted empty field is the empty string.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", mode)
        .csv(path)
    )


def _kind(values: Column) -> Column:
    """``int`` when every value is a whole number of 32 bits, ``double`` when every value is a
    number or NaN, else ``string``; also that when there is no value."""
    number = values.rlike(NUMBER_PATTERN)
    whole = F.when(values.isNotNull(), values.rlike(r"^[+-]?[0-9]+\z") & values.try_cast("int").isNotNull())
    return (F.when(F.bool_and(whole), "int").when(F.bool_and(number | (values == "NaN")), "double").otherwise("string"))


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """CSV files with a header; each column int, double, or text as soon as one value is no
    number in decimal or scientific notation (``1d``, ``0x1F`` and ``Infinity`` are text).
    Dates and booleans are text, and quoted empty fields stay empty strings.

    Inference costs an extra pass over the input; pass a schema to ``read_csv_text`` or
    ``spark.read.schema`` when the layout is known.
    """
    text = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"').option("nullValue", _NO_NULL_TEXT).csv(path)
    column = {name: F.col("`" + name.replace("`", "``") + "`") for name in text.columns}
    kinds = text.agg(*[_kind(c).alias(name) for name, c in column.items()]).first()
    return text.select(*[c if kind == "string" else c.cast(kind).alias(name) for (name, c), kind in zip(column.items(), kinds, strict=True)])


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | None = None,
                      expected: T.StructType | None = None) -> DataFrame:
    """Multiline JSON (arrays of objects spread over lines). Without a schema the
    inferred one is the union of all keys; a missing key reads as null. Columns of
    ``expected`` that no record carries are added as nulls.
    """
    reader = spark.read.option("multiLine", True)
    df = (reader.schema(schema) if schema is not None else reader).json(path)
    absent = {f.name: F.lit(None).cast(f.dataType) for f in expected or [] if f.name not in df.columns}
    return df.withColumns(absent) if absent else df
