"""The film catalog: counts, filters, profitability, the title join, profiles, casts.

The catalog arrives as CSV text (``movie_records``). Money and vote columns are text
that may hold ``n/a``, padding, scientific notation or, in misparsed records, prose;
``marquee.functions.parse_number`` turns them into numbers leniently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import (
    film_number,
    has_ascii_digit,
    parse_number,
    parse_truncated_int,
)
from marquee.operators.correlation import correlation_matrix
from marquee.operators.filters import drop_incomplete
from marquee.operators.profile import (
    count_matching,
    count_rows,
    describe_text,
    distinct_values,
    match_share,
    null_profile,
    repeated_rows,
    unparseable_counts,
)
from marquee.operators.regression import least_squares
from marquee.operators.sampling import keyed_sample
from marquee.plans.sqlbits import film_no, not_nan, num, trunc_int
from marquee.session import land, materialize, scratch_path
from marquee.sinks.csv import write_csv, write_csv_and_read
from marquee.sinks.text import (
    report_lines,
    write_report,
    write_scalar_report,
    write_text_column,
)
from marquee.sources.files import read_csv_text, read_table
from marquee.sources.schemas import CATALOG_COLUMNS, CATALOG_NUMERIC, CATALOG_TEXT_SCHEMA

CATALOG = "movie_records"

# The six numeric columns the correlation matrix covers.
CORRELATED = ["budget", "popularity", "revenue", "runtime", "vote_average", "vote_count"]


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG)


# -- building blocks ----------------------------------------------------------------

def lenient_cast(df: DataFrame) -> DataFrame:
    """All 15 columns in table order, numeric text converted: doubles, and vote_count
    as the parsed number truncated toward zero (null outside the int range)."""
    out = []
    for c in CATALOG_COLUMNS:
        kind = CATALOG_NUMERIC.get(c)
        if kind == "double":
            out.append(parse_number(c).alias(c))
        elif kind == "int":
            out.append(parse_truncated_int(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def is_profitable(money_type: str = "double"):
    """Parsed revenue strictly above parsed budget, compared as ``money_type``.

    Doubles keep whole amounts exact up to 2^53; 32-bit floats would call revenue
    16777217 equal to budget 16777216.
    """
    return parse_number("revenue").cast(money_type) > parse_number("budget").cast(money_type)


def profitable_rows(df: DataFrame, money_type: str = "double") -> DataFrame:
    """``title, profitable_budget, profitable_revenue`` of records whose parsed revenue
    exceeds their parsed budget. A null on either side drops the record; a zero budget
    with positive revenue counts."""
    return df.filter(is_profitable(money_type)).select(
        F.col("title"),
        parse_number("budget").cast(money_type).alias("profitable_budget"),
        parse_number("revenue").cast(money_type).alias("profitable_revenue"),
    )


def join_profitable(df: DataFrame) -> DataFrame:
    """Every record paired with every profitable row of equal title (bag semantics:
    repeated titles multiply; null titles never match). ``title`` first, then the
    other catalog columns, then the profitable amounts."""
    return df.join(profitable_rows(df), ["title"], "inner")


def recast_joined(joined: DataFrame) -> DataFrame:
    """The joined rows with the catalog's budget and revenue as parsed numbers."""
    return joined.withColumns({"budget": parse_number("budget"), "revenue": parse_number("revenue")})


def titles_with_digits(df: DataFrame) -> DataFrame:
    return df.filter(has_ascii_digit("title"))


def report_summary(df: DataFrame) -> DataFrame:
    """The catalog job's counts in one row, from one scan and two small aggregations.

    ``n_joined`` is the size of the title join without building it: per title, the
    number of records times the number of profitable records.
    """
    per_title = df.groupBy("title").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col("release_date").contains("2012"), F.lit(False))).alias("n_2012"),
        F.count_if(F.coalesce(is_profitable(), F.lit(False))).alias("n_prof"),
        F.count_if(F.coalesce(has_ascii_digit("title"), F.lit(False))).alias("n_digit"),
    )
    return per_title.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce(F.sum("n_2012"), F.lit(0)).cast("bigint").alias("n_2012"),
        F.coalesce(F.sum("n_prof"), F.lit(0)).cast("bigint").alias("n_profitable"),
        F.coalesce(F.sum("n_digit"), F.lit(0)).cast("bigint").alias("n_digit_titles"),
        F.coalesce(
            F.sum(F.when(F.col("title").isNotNull(), F.col("n") * F.col("n_prof"))), F.lit(0)
        ).cast("bigint").alias("n_joined"),
    )


# -- queries --------------------------------------------------------------------------

def record_count(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every record, repeats and misparsed ones included; also written as a one-line
    text report."""
    res = materialize(count_rows(catalog(spark, folder), "n_records"))
    write_scalar_report(res, out or scratch_path(spark, "catalog-count"))
    return res


def releases_2012(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Records whose release date text holds ``2012`` anywhere (a substring, not a
    year); also written as a one-line text report."""
    res = materialize(count_matching(catalog(spark, folder), F.col("release_date").contains("2012"), "n_2012"))
    write_scalar_report(res, out or scratch_path(spark, "catalog-2012"))
    return res


def profitable_movies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Profitable records, written as a CSV folder and read back."""
    return write_csv_and_read(profitable_rows(catalog(spark, folder)), out or scratch_path(spark, "profitable"))


def digit_titles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Records whose title holds an ASCII digit, written as a CSV folder and read back."""
    return write_csv_and_read(titles_with_digits(catalog(spark, folder)), out or scratch_path(spark, "digit-titles"))


def profitable_title_join(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The title join, written as a CSV folder and read back."""
    return write_csv_and_read(join_profitable(catalog(spark, folder)), out or scratch_path(spark, "title-join"))


def profitable_join_recast(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The title join with budget and revenue as numbers, written as CSV and read back."""
    joined = recast_joined(join_profitable(catalog(spark, folder)))
    return write_csv_and_read(joined, out or scratch_path(spark, "title-join-recast"))


def numeric_correlations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Pearson matrix of the six numeric columns over records complete after the
    cast; all 36 cells are also written as ``col_x col_y: corr`` report lines."""
    complete = drop_incomplete(lenient_cast(catalog(spark, folder)))
    res = materialize(correlation_matrix(complete, CORRELATED))
    write_matrix_report(res, out or scratch_path(spark, "catalog-corr"))
    return res


def null_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Null count per column; also written as ``column: count`` lines in column order."""
    res = materialize(null_profile(catalog(spark, folder)))
    write_profile_report(res, out or scratch_path(spark, "catalog-nulls"))
    return res


def text_summary(spark: SparkSession, folder: str) -> DataFrame:
    return describe_text(catalog(spark, folder))


def unparseable(spark: SparkSession, folder: str) -> DataFrame:
    return unparseable_counts(catalog(spark, folder), list(CATALOG_NUMERIC))


def repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_rows(catalog(spark, folder), ["movie_id", "title"])


def profitable_share(spark: SparkSession, folder: str) -> DataFrame:
    return match_share(catalog(spark, folder), is_profitable(), "n_records", "n_profitable")


def sample_records(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible sample: a record is kept when the keyed draw of its movie_id text
    falls below ``fraction``, so copies travel together and reruns agree."""
    return keyed_sample(catalog(spark, folder), "movie_id", fraction, seed)


def lenient_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return lenient_cast(catalog(spark, folder))


def complete_records(spark: SparkSession, folder: str) -> DataFrame:
    return drop_incomplete(lenient_cast(catalog(spark, folder)))


def language_values(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_values(catalog(spark, folder), "original_language")


def csv_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the catalog as a CSV folder (header in every part) and read it back."""
    path = path or scratch_path(spark, "catalog-csv")
    write_csv(catalog(spark, folder), path)
    return read_csv_text(spark, path, CATALOG_TEXT_SCHEMA)


def titles_text(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write titles one per line (null as an empty line) and read the lines back."""
    path = path or scratch_path(spark, "catalog-titles")
    write_text_column(catalog(spark, folder), "title", path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def profitability_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The catalog job end to end over ``movie_records``; returns its summary row."""
    out = out or scratch_path(spark, "catalog-job")
    return run_catalog_job(spark, f"{folder.rstrip('/')}/{CATALOG}.parquet", out, input_format="parquet")


def genre_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre named in the ``|``-separated genres text: records, profitable records
    and their share. Names are trimmed, a
    record that repeats one counts once, and empty names are skipped."""
    df = catalog(spark, folder).select(
        F.explode(F.array_distinct(F.transform(F.split(F.col("genres"), r"\|"), lambda g: F.trim(g)))).alias("genre"),
        F.coalesce(is_profitable(), F.lit(False)).alias("profitable"),
    )
    return (
        df.filter(F.col("genre") != "")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_if("profitable").alias("n_profitable"))
        .withColumn("share", F.col("n_profitable") / F.col("n_records"))
    )


def release_year(c="release_date"):
    """The year of a release date, padding aside; see ``year_of``."""
    return year_of(F.trim(F.col(c)))


def year_of(t: Column) -> Column:
    """The year of a text that is wholly ``yyyy-MM-dd``, ``MM/dd/yyyy`` or a bare
    ``yyyy``; null for any other text."""
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.substring(t, 1, 4))
        .when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.substring(t, 7, 4))
        .when(t.rlike(r"^[0-9]{4}\z"), t)
        .cast("int")
    )


def releases_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per release year (null where the date text has no known form): records,
    profitable records and their share."""
    return (
        catalog(spark, folder)
        .select(release_year().alias("year"), F.coalesce(is_profitable(), F.lit(False)).alias("profitable"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_if("profitable").alias("n_profitable"))
        .withColumn("share", F.col("n_profitable") / F.col("n_records"))
    )


REVENUE_TERMS = ["budget", "popularity", "runtime", "vote_average", "vote_count"]


def revenue_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue explained by five other numbers of a film, over complete records."""
    return least_squares(complete_records(spark, folder), "revenue", REVENUE_TERMS)


def misparsed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records the typed ingest sets aside: their id is not 1 to 18 digits, typically
    because an unescaped quote shifted every field one column; all columns as stored."""
    return typed_catalog(catalog(spark, folder))[1]


# -- the catalog job -------------------------------------------------------------------

def run_catalog_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    input_format: str = "csv",
    mode: str = "errorifexists",
) -> DataFrame:
    """Read the catalog, write its reports and exports, return the summary row.

    Writes under ``output_dir``: ``num_records`` and ``num_2012`` (one-line text
    reports), ``profitable`` / ``digit_titles`` / ``joined`` (CSV folders with headers)
    and ``joined_recast`` (the joined rows with budget and revenue as numbers).
    The CSV input is read with the all-text schema, quoted newlines kept.
    """
    out = output_dir.rstrip("/")
    if input_format == "csv":
        # Six outputs read the input: parse the CSV once into a columnar copy.
        df = land(read_csv_text(spark, input_path, CATALOG_TEXT_SCHEMA), "catalog-landing")
    else:
        df = spark.read.format(input_format).load(input_path).select(*CATALOG_COLUMNS)

    # Stored once: both one-line reports and the returned row read this copy.
    summary = materialize(report_summary(df), "catalog-summary")
    write_scalar_report(summary.select("n_records"), f"{out}/num_records", mode=mode)
    write_scalar_report(summary.select("n_2012"), f"{out}/num_2012", mode=mode)

    write_csv(profitable_rows(df), f"{out}/profitable", mode)
    write_csv(titles_with_digits(df), f"{out}/digit_titles", mode)
    # The recast copy is made from the written join, not by joining again.
    joined = write_csv_and_read(join_profitable(df), f"{out}/joined", mode)
    write_csv(recast_joined(joined), f"{out}/joined_recast", mode)
    return summary


def write_profile_report(profile: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A null profile as ``column: count`` lines, in column order."""
    write_report(report_lines(profile, "column_name", "null_count", keep=("position",)),
                 path, mode, ordered_by="position")


def write_matrix_report(matrix: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Every cell of a correlation matrix as a ``col_x col_y: corr`` line."""
    lines = matrix.select(
        F.concat(F.col("col_x"), F.lit(" "), F.col("col_y"), F.lit(": "),
                 F.coalesce(F.col("corr").cast("string"), F.lit("null"))).alias("line"),
        F.concat(F.col("col_x"), F.lit(" "), F.col("col_y")).alias("pair"),
    )
    write_report(lines, path, mode, ordered_by="pair")


# -- the typed ingest -------------------------------------------------------------------

def typed_catalog(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the text catalog into typed well-formed records and the rest.

    A record is well formed when its movie_id is 1 to 18 digits after trimming; the
    others (misparsed records whose fields sit one column off) go to quarantine
    unchanged.
    """
    number = film_number("movie_id")
    good = df.filter(number.isNotNull())
    bad = df.filter(number.isNull())
    cast = lenient_cast(good.withColumn("movie_id", number))
    typed = cast.withColumn(
        "adult",
        F.when(F.col("adult") == "True", F.lit(True)).when(F.col("adult") == "False", F.lit(False)),
    )
    return typed, bad


def ingest_catalog(
    spark: SparkSession,
    csv_path: str,
    table_path: str,
    quarantine_path: str,
    mode: str = "errorifexists",
) -> None:
    """Read the catalog CSV folder and write the typed table and the quarantine.

    The CSV is parsed once into a landing copy under the shared folder; both outputs
    are then written from that columnar copy instead of parsing the CSV twice.
    """
    raw = land(read_csv_text(spark, csv_path, CATALOG_TEXT_SCHEMA), "catalog-landing")
    typed, bad = typed_catalog(raw)
    typed.write.mode(mode).parquet(table_path)
    bad.write.mode(mode).parquet(quarantine_path)


# -- the same results stated in SQL (DuckDB) -------------------------------------------

_TEXT = ", ".join(c for c in CATALOG_COLUMNS)
_CAST_SELECT = ", ".join(
    num(c) + f" AS {c}" if CATALOG_NUMERIC.get(c) == "double"
    else trunc_int(c) + f" AS {c}" if CATALOG_NUMERIC.get(c) == "int"
    else c
    for c in CATALOG_COLUMNS
)
_PROFITABLE = f"{num('revenue')} > {num('budget')}"

RECORD_COUNT_SQL = "SELECT count(*)::BIGINT AS n_records FROM movie_records"

RELEASES_2012_SQL = (
    "SELECT count(*) FILTER (WHERE contains(release_date, '2012'))::BIGINT AS n_2012 FROM movie_records"
)

PROFITABLE_SQL = (
    f"SELECT title, {num('budget')} AS profitable_budget, {num('revenue')} AS profitable_revenue "
    f"FROM movie_records WHERE {_PROFITABLE}"
)

DIGIT_TITLES_SQL = f"SELECT {_TEXT} FROM movie_records WHERE regexp_matches(title, '[0-9]')"

_OTHER = ", ".join(f"m.{c}" for c in CATALOG_COLUMNS if c != "title")
TITLE_JOIN_SQL = (
    f"SELECT m.title, {_OTHER}, p.profitable_budget, p.profitable_revenue "
    f"FROM movie_records m JOIN ({PROFITABLE_SQL}) p ON m.title = p.title"
)

_OTHER_RECAST = ", ".join(
    (num(f"m.{c}") + f" AS {c}") if c in ("budget", "revenue") else f"m.{c}"
    for c in CATALOG_COLUMNS if c != "title"
)
JOIN_RECAST_SQL = (
    f"SELECT m.title, {_OTHER_RECAST}, p.profitable_budget, p.profitable_revenue "
    f"FROM movie_records m JOIN ({PROFITABLE_SQL}) p ON m.title = p.title"
)

LENIENT_CAST_SQL = f"SELECT {_CAST_SELECT} FROM movie_records"

COMPLETE_RECORDS_SQL = (
    f"SELECT * FROM ({LENIENT_CAST_SQL}) WHERE "
    + " AND ".join(
        f"{c} IS NOT NULL" + (f" AND {not_nan(c)}" if CATALOG_NUMERIC.get(c) == "double" else "")
        for c in CATALOG_COLUMNS
    )
)

_PAIRS = [(x, y) for x in CORRELATED for y in CORRELATED]
NUMERIC_CORRELATIONS_SQL = (
    "WITH c AS (" + COMPLETE_RECORDS_SQL + ") "
    + " UNION ALL ".join(
        f"SELECT '{x}' AS col_x, '{y}' AS col_y, "
        + ("1.0::DOUBLE AS corr" if x == y else
           f"CASE WHEN stddev_samp({x}) = 0 OR stddev_samp({y}) = 0 THEN NULL "
           f"ELSE covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END AS corr FROM c")
        for x, y in _PAIRS
    )
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM movie_records"
    for i, c in enumerate(CATALOG_COLUMNS)
)

TEXT_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n_nonnull, avg({num(c)}) AS mean, "
    f"stddev_samp({num(c)}) AS stddev, min({c}) AS min_value, max({c}) AS max_value FROM movie_records"
    for c in CATALOG_COLUMNS
)

UNPARSEABLE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n_nonnull, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {num(c)} IS NULL)::BIGINT AS n_unparseable FROM movie_records"
    for c in CATALOG_NUMERIC
)

REPEATED_RECORDS_SQL = (
    f"SELECT movie_id, title, count(*)::BIGINT AS n_copies FROM movie_records "
    f"GROUP BY {_TEXT} HAVING count(*) > 1"
)

PROFITABLE_SHARE_SQL = (
    f"SELECT count(*)::BIGINT AS n_records, count(*) FILTER (WHERE {_PROFITABLE})::BIGINT AS n_profitable, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE {_PROFITABLE}))::DOUBLE / count(*) END AS share "
    f"FROM movie_records"
)

LANGUAGE_VALUES_SQL = "SELECT DISTINCT original_language FROM movie_records"

REPORT_SUMMARY_SQL = (
    "SELECT (SELECT count(*) FROM movie_records)::BIGINT AS n_records, "
    "(SELECT count(*) FROM movie_records WHERE contains(release_date, '2012'))::BIGINT AS n_2012, "
    f"(SELECT count(*) FROM movie_records WHERE {_PROFITABLE})::BIGINT AS n_profitable, "
    "(SELECT count(*) FROM movie_records WHERE regexp_matches(title, '[0-9]'))::BIGINT AS n_digit_titles, "
    f"(SELECT count(*) FROM ({TITLE_JOIN_SQL}))::BIGINT AS n_joined"
)

CSV_ROUND_TRIP_SQL = f"SELECT {_TEXT} FROM movie_records"

TITLES_TEXT_SQL = "SELECT coalesce(title, '') AS line FROM movie_records"

TYPED_INGEST_SQL = (
    "SELECT " + ", ".join(
        f"{film_no('movie_id')} AS movie_id" if c == "movie_id"
        else (num(c) + f" AS {c}") if CATALOG_NUMERIC.get(c) == "double"
        else (trunc_int(c) + f" AS {c}") if CATALOG_NUMERIC.get(c) == "int"
        else "CASE adult WHEN 'True' THEN true WHEN 'False' THEN false END AS adult" if c == "adult"
        else c
        for c in CATALOG_COLUMNS
    ) + f" FROM movie_records WHERE {film_no('movie_id')} IS NOT NULL"
)

GENRE_PROFITABILITY_SQL = (
    "SELECT genre, count(*)::BIGINT AS n_records, count(*) FILTER (WHERE p)::BIGINT AS n_profitable, "
    "(count(*) FILTER (WHERE p))::DOUBLE / count(*) AS share FROM ("
    f"SELECT unnest(list_distinct(list_transform(string_split(genres, '|'), lambda g: trim(g)))) AS genre, coalesce({_PROFITABLE}, false) AS p "
    "FROM movie_records) WHERE genre <> '' GROUP BY genre"
)

SAMPLE_RECORDS_SQL = (
    f"SELECT {_TEXT} FROM movie_records "
    "WHERE ('0x' || substr(md5('42:' || movie_id), 1, 13))::BIGINT / 4503599627370496.0 < 0.1"
)

_YEAR = (
    "(CASE WHEN regexp_full_match(trim(release_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN substr(trim(release_date), 1, 4) "
    "WHEN regexp_full_match(trim(release_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN substr(trim(release_date), 7, 4) "
    "WHEN regexp_full_match(trim(release_date), '[0-9]{4}') THEN trim(release_date) END)::INTEGER"
)
RELEASES_BY_YEAR_SQL = (
    f"SELECT {_YEAR} AS year, count(*)::BIGINT AS n_records, "
    f"count(*) FILTER (WHERE coalesce({_PROFITABLE}, false))::BIGINT AS n_profitable, "
    f"(count(*) FILTER (WHERE coalesce({_PROFITABLE}, false)))::DOUBLE / count(*) AS share "
    "FROM movie_records GROUP BY 1"
)

MISPARSED_RECORDS_SQL = f"SELECT {_TEXT} FROM movie_records WHERE {film_no('movie_id')} IS NULL"
