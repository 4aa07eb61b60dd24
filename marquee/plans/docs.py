"""Film records from multiline JSON: lookups, abstract lengths, profiles, the title
match against the catalog, and the JSON ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import codepoint_length, parity_transform
from marquee.operators.filters import filter_equals
from marquee.operators.profile import distinct_values, null_profile
from marquee.operators.topk import top_k
from marquee.plans.catalog import write_profile_report
from marquee.session import land, materialize, scratch_path
from marquee.sinks.csv import write_csv
from marquee.sinks.text import write_by_format, write_report
from marquee.sources.files import read_json_records, read_table
from marquee.sources.schemas import DOCS_SCHEMA

DOCS = "movie_docs"
_COLUMNS = DOCS_SCHEMA.names


def docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DOCS)


# -- building blocks ----------------------------------------------------------------

def with_extract_length(df: DataFrame) -> DataFrame:
    return df.withColumn("extract_length", codepoint_length("extract"))


def longest_order():
    """Longest extract first, then title in code-point order (null last), then year."""
    n = codepoint_length("extract")
    return [n.desc(), F.col("title").asc_nulls_last(), F.col("year").asc_nulls_last()]


def _longest_key():
    # A struct compared field by field: shortest negative length first, then titles
    # with a value before null ones, then the title itself.
    n = codepoint_length("extract")
    return F.when(F.col("extract").isNotNull(),
                  F.struct((-n).alias("neg_len"), F.col("title").isNull().alias("no_title"),
                           F.col("title").alias("title")))


def horror_2011(df: DataFrame) -> DataFrame:
    """Records of year 2011 whose single genre field is exactly ``Horror``."""
    return filter_equals(df, {"year": 2011, "genre": "Horror"})


def lookups_summary(df: DataFrame) -> DataFrame:
    """One row from one pass: the 2011 Horror count, and the title and length of the
    longest extract (ties to the least title, null titles last)."""
    best = F.min(_longest_key())
    return df.agg(
        F.count_if(F.coalesce((F.col("year") == 2011) & (F.col("genre") == "Horror"), F.lit(False)))
        .alias("n_horror_2011"),
        best.alias("_best"),
    ).select(
        "n_horror_2011",
        F.col("_best.title").alias("longest_title"),
        (-F.col("_best.neg_len")).cast("int").alias("longest_length"),
    )


def longest_title(df: DataFrame) -> DataFrame:
    """``title, extract_length`` of the record with the longest extract; no row when no
    extract exists. A single aggregate: no sort, one row per task shuffled."""
    return (
        df.agg(F.min(_longest_key()).alias("_best"))
        .filter(F.col("_best").isNotNull())
        .select(F.col("_best.title").alias("title"),
                (-F.col("_best.neg_len")).cast("int").alias("extract_length"))
    )


# -- queries --------------------------------------------------------------------------

def lookups_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The JSON records job end to end over ``movie_docs``; returns its summary row."""
    out = out or scratch_path(spark, "docs-job")
    return run_docs_job(spark, f"{folder.rstrip('/')}/{DOCS}.parquet", out, input_format="parquet")


def docs_title_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a JSON record and a catalog record with exactly equal, non-null title."""
    from marquee.plans.catalog import catalog

    left = docs(spark, folder).select("title", "year")
    right = catalog(spark, folder).select("title", "movie_id", "release_date")
    return left.join(right, ["title"], "inner").select("title", "year", "movie_id", "release_date")


def extract_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    n = codepoint_length("extract")
    return docs(spark, folder).agg(
        F.count(n).alias("n_nonnull"),
        F.avg(n).alias("mean_length"),
        F.stddev_samp(n).alias("stddev_length"),
        F.min(n).cast("int").alias("min_length"),
        F.max(n).cast("int").alias("max_length"),
    )


def horror_2011_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The 2011 Horror records, all columns; written as a CSV folder (list columns as
    JSON array text)."""
    rows = horror_2011(docs(spark, folder))
    write_csv(rows, out or scratch_path(spark, "horror-2011"))
    return rows


def longest_extract_title(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The longest-abstract title; also written as a one-line text report."""
    res = materialize(longest_title(docs(spark, folder)))
    write_report(res.select("title"), out or scratch_path(spark, "longest-title"))
    return res


def extract_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return docs(spark, folder).select("title", "year", codepoint_length("extract").alias("extract_length"))


def longest_extracts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k records with the longest extracts, ranked."""
    ranked = top_k(docs(spark, folder).filter(F.col("extract").isNotNull()), longest_order(), k)
    return ranked.select(F.col("rank").cast("int"), "title", "year",
                         codepoint_length("extract").alias("extract_length"))


def genre_values(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_values(docs(spark, folder), "genre")


def docs_null_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Null count per column (an empty text or list is not null); also written as
    ``column: count`` lines."""
    res = materialize(null_profile(docs(spark, folder)))
    write_profile_report(res, out or scratch_path(spark, "docs-nulls"))
    return res


# -- jobs ------------------------------------------------------------------------------

def run_docs_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    input_format: str = "json",
    mode: str = "errorifexists",
) -> DataFrame:
    """Read film records, write the job's outputs, return its summary row.

    Writes under ``output_dir``: ``horror_2011`` (CSV folder with a header),
    ``longest_title`` (one-line text report) and ``even_odd`` (the even/odd transform
    of 0..9 as a text folder).
    """
    out = output_dir.rstrip("/")
    if input_format == "json":
        # Two outputs read the records: parse the JSON once into a columnar copy.
        df = land(read_json_records(spark, input_path, expected=DOCS_SCHEMA), "docs-landing")
    else:
        df = spark.read.format(input_format).load(input_path)

    write_by_format(horror_2011(df), f"{out}/horror_2011", "csv", mode)
    summary = materialize(lookups_summary(df))
    write_report(summary.filter(F.col("longest_length").isNotNull()).select("longest_title"),
                 f"{out}/longest_title", mode)
    seq = spark.range(10).select(parity_transform("id").alias("value"))
    write_by_format(seq, f"{out}/even_odd", "text", mode)
    return summary


def ingest_docs(spark: SparkSession, json_path: str, table_path: str, mode: str = "errorifexists",
                columns: list[str] | None = None) -> DataFrame:
    """Read multiline JSON film files (schema inferred as the union of all keys) and
    write them as a Parquet table; returns the table as read back.

    Inference orders columns by name; ``columns`` puts the named ones first, in that
    order, and keeps any others after them.
    """
    df = read_json_records(spark, json_path, expected=DOCS_SCHEMA)
    if columns:
        first = [c for c in columns if c in df.columns]
        df = df.select(*first, *[c for c in df.columns if c not in first])
    df.write.mode(mode).parquet(table_path)
    return spark.read.parquet(table_path)


# -- the same results stated in SQL (DuckDB) -------------------------------------------

_ALL = ", ".join(f'"{c}"' for c in _COLUMNS)

EXTRACT_LENGTHS_SQL = "SELECT title, year, length(extract)::INTEGER AS extract_length FROM movie_docs"

EXTRACT_LENGTH_STATS_SQL = (
    "SELECT count(length(extract))::BIGINT AS n_nonnull, avg(length(extract)) AS mean_length, "
    "stddev_samp(length(extract)) AS stddev_length, min(length(extract))::INTEGER AS min_length, "
    "max(length(extract))::INTEGER AS max_length FROM movie_docs"
)

HORROR_2011_SQL = f"SELECT {_ALL} FROM movie_docs WHERE year = 2011 AND genre = 'Horror'"

_RANKED = (
    "SELECT title, year, length(extract)::INTEGER AS extract_length, "
    "row_number() OVER (ORDER BY length(extract) DESC, title ASC NULLS LAST, year ASC NULLS LAST) AS rank "
    "FROM movie_docs WHERE extract IS NOT NULL"
)

LONGEST_TITLE_SQL = f"SELECT title, extract_length FROM ({_RANKED}) WHERE rank = 1"

LONGEST_EXTRACTS_SQL = f"SELECT rank::INTEGER AS rank, title, year, extract_length FROM ({_RANKED}) WHERE rank <= 10"

GENRE_VALUES_SQL = "SELECT DISTINCT genre FROM movie_docs"

DOCS_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS null_count FROM movie_docs"
    for i, c in enumerate(_COLUMNS)
)

TITLE_MATCHES_SQL = (
    "SELECT d.title, d.year, m.movie_id, m.release_date FROM movie_docs d "
    "JOIN movie_records m ON d.title = m.title"
)

LOOKUPS_SUMMARY_SQL = (
    "SELECT (SELECT count(*) FROM movie_docs WHERE year = 2011 AND genre = 'Horror')::BIGINT AS n_horror_2011, "
    f"(SELECT title FROM ({_RANKED}) WHERE rank = 1) AS longest_title, "
    f"(SELECT extract_length FROM ({_RANKED}) WHERE rank = 1) AS longest_length"
)
