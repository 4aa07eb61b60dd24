"""The voyage manifest: profile and clean, and the survival classifier.

The manifest job reads the CSV, counts and profiles it, drops incomplete rows and
exports the clean rows; the training job splits the clean rows reproducibly, fits a
depth-5 random forest on the train side and scores the test side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import to_float32
from marquee.operators import model
from marquee.operators.correlation import correlation_matrix
from marquee.operators.filters import drop_incomplete, preview, rows_where_null
from marquee.operators.profile import (
    count_rows,
    describe_mixed,
    distinct_values,
    match_share,
    null_count,
    null_profile,
)
from marquee.operators.sampling import keyed_side, keyed_split
from marquee.plans.catalog import write_matrix_report, write_profile_report
from marquee.plans.sqlbits import not_nan
from marquee.session import land, materialize, scratch_path
from marquee.sinks.csv import write_csv, write_csv_and_read
from marquee.sinks.text import write_scalar_report, write_text_column
from marquee.sources.files import read_csv_inferred, read_table
from marquee.sources.schemas import MANIFEST_COLUMNS

MANIFEST = "passengers"
LABEL = "survived"
ID = "passenger_id"
# Model features, in vector order. The label and the id are never features.
FEATURES = ["pclass", "age", "sib_sp", "parch", "fare"]
# Columns of the manifest correlation matrix, in order.
CORRELATED = ["pclass", "age", "sib_sp", "parch", "fare", "survived", "passenger_id"]
# Columns the manifest job stores as 32-bit floats.
FLOAT_COLUMNS = ["age", "fare"]
SEED = 42
TRAIN_SHARE = 0.7


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MANIFEST)


# -- building blocks ----------------------------------------------------------------

def cast_to_float(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Round the listed columns to 32-bit float in place; names the table lacks are
    skipped. Null stays null and NaN stays NaN."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: to_float32(c) for c in present})


def complete_row(df: DataFrame) -> Column:
    """True when no column is null and no floating-point column is NaN."""
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f.name)
        ok = c.isNotNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return cond


def clean_rows(df: DataFrame) -> DataFrame:
    """Rows with no null and no NaN in any column; idempotent."""
    return drop_incomplete(df)


def split_sides(df: DataFrame, seed: int = SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """``passenger_id, side``: ``train`` or ``test`` from a keyed draw of the id."""
    return df.select(ID, keyed_side(ID, seed, train_share).alias("side"))


def fit_survival_forest(train: DataFrame, features: Sequence[str] = FEATURES, seed: int = SEED):
    """Random forest (20 trees, depth 5, Gini, 32 bins), seeded and laid out by
    passenger id, so reruns in any session agree; rejects the label or the id listed
    as a feature before fitting."""
    return model.fit_forest(train, features, LABEL, seed, excluded=[ID], key=ID)


def _train_and_score(clean: DataFrame, seed: int = SEED):
    train, test = keyed_split(clean, ID, seed, TRAIN_SHARE)
    forest = fit_survival_forest(train, FEATURES, seed)
    return forest, model.score(forest, test, [ID, LABEL])


# -- queries --------------------------------------------------------------------------

def complete_share(spark: SparkSession, folder: str) -> DataFrame:
    df = manifest(spark, folder)
    return match_share(df, complete_row(df), "n_rows", "n_complete")


def keyed_split_sides(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    return split_sides(clean_rows(manifest(spark, folder)), seed)


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Feature arrays of complete rows; a null or NaN feature would fail the job."""
    return model.assemble(clean_rows(manifest(spark, folder)), FEATURES, [ID, LABEL])


def feature_vectors_skip_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Feature arrays of every row whose five features are present and not NaN."""
    return model.assemble(manifest(spark, folder), FEATURES, [ID, LABEL], skip_invalid=True)


def forest_importances(spark: SparkSession, folder: str, seed: int = SEED,
                       model_path: str | None = None) -> DataFrame:
    """Fit the forest on the train side and report its feature importances; the
    fitted model is saved for scoring."""
    train, _ = keyed_split(clean_rows(manifest(spark, folder)), ID, seed, TRAIN_SHARE)
    forest = fit_survival_forest(train, FEATURES, seed)
    forest.write().save(model_path or scratch_path(spark, "survival-forest"))
    return model.feature_importances(spark, forest, FEATURES)


def forest_predictions(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Test rows scored by the forest fitted on the train side."""
    _, scored = _train_and_score(clean_rows(manifest(spark, folder)), seed)
    return scored


def survival_accuracy(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The training job end to end over ``passengers``; returns its summary row."""
    out = out or scratch_path(spark, "training-job")
    return run_training_job(spark, f"{folder.rstrip('/')}/{MANIFEST}.parquet", out, input_format="parquet")


def row_count(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Manifest rows; also written as a one-line text report."""
    res = materialize(count_rows(manifest(spark, folder), "n_rows"))
    write_scalar_report(res, out or scratch_path(spark, "manifest-count"))
    return res


def first_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return preview(manifest(spark, folder), n, order_by=[ID])


def float_cast(spark: SparkSession, folder: str, columns: Sequence[str] = ("age", "fare", "weight")) -> DataFrame:
    """Age and fare rounded to 32-bit float; ``weight`` is absent and skipped."""
    return cast_to_float(manifest(spark, folder), columns)


def summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Summary statistics of every column after the float cast; written as a CSV
    folder with a header and read back."""
    res = describe_mixed(cast_to_float(manifest(spark, folder), FLOAT_COLUMNS))
    return write_csv_and_read(res, out or scratch_path(spark, "manifest-summary"))


def null_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Null count per column (NaN is not null); written as ``column: count`` lines,
    with the embarked and age counts also as one-line reports."""
    df = manifest(spark, folder)
    res = materialize(null_profile(df))
    base = out or scratch_path(spark, "manifest-nulls")
    write_profile_report(res, f"{base}/all")
    for name in ("embarked", "age"):
        write_scalar_report(null_count(df, name).select("null_count"), f"{base}/{name}")
    return res


def missing_embarked(spark: SparkSession, folder: str) -> DataFrame:
    return rows_where_null(manifest(spark, folder), "embarked")


def missing_age(spark: SparkSession, folder: str) -> DataFrame:
    return rows_where_null(manifest(spark, folder), "age")


def embarked_values(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct ports, null included; written one value per line."""
    res = materialize(distinct_values(manifest(spark, folder), "embarked"))
    write_text_column(res, "embarked", out or scratch_path(spark, "embarked-values"))
    return res


def age_values(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct ages after the 32-bit float cast, null included; written one per line."""
    res = materialize(distinct_values(manifest(spark, folder), to_float32("age").alias("age")))
    write_text_column(res, "age", out or scratch_path(spark, "age-values"))
    return res


def profile_and_clean(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The manifest job end to end over ``passengers``; returns the clean rows."""
    out = out or scratch_path(spark, "manifest-job")
    return run_manifest_job(spark, f"{folder.rstrip('/')}/{MANIFEST}.parquet", out, input_format="parquet")


def manifest_correlations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Pearson matrix of seven columns over complete rows; all 49 cells also written
    as report lines."""
    res = materialize(correlation_matrix(clean_rows(manifest(spark, folder)), CORRELATED))
    write_matrix_report(res, out or scratch_path(spark, "manifest-corr"))
    return res


def clean_single_file(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Complete rows (age and fare as float) written as one CSV file and read back."""
    clean = cast_to_float(clean_rows(manifest(spark, folder)), FLOAT_COLUMNS)
    return write_csv_and_read(clean, out or scratch_path(spark, "clean-single"), single_file=True)


def null_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Null counts written as ``column: count`` lines in a text folder, read back with
    each line's place."""
    path = out or scratch_path(spark, "null-report")
    write_profile_report(null_profile(manifest(spark, folder)), path)
    return read_report_lines(spark, path)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a one-file report with their 1-based place in the file."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("_at")
    )
    # A report is one small file, so one task reads all its lines in order.
    return lines.select(F.row_number().over(_file_order()).cast("int").alias("position"), "line")


def _file_order():
    from pyspark.sql import Window

    return Window.orderBy("_at")


def survival_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate per ticket class and sex, over every manifest row."""
    return manifest(spark, folder).groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("n_passengers"),
        F.sum("survived").cast("bigint").alias("n_survived"),
        F.avg(F.col("survived").cast("double")).alias("survival_rate"),
    )


# -- jobs ------------------------------------------------------------------------------

def _read_manifest(spark: SparkSession, input_path: str, input_format: str) -> DataFrame:
    if input_format == "csv":
        # Inference and every later output would each parse the CSV: parse it once.
        return land(read_csv_inferred(spark, input_path), "manifest-landing")
    return spark.read.format(input_format).load(input_path)


def run_manifest_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    input_format: str = "csv",
    mode: str = "errorifexists",
) -> DataFrame:
    """Read the manifest, profile it, and export the clean rows; returns them.

    Writes under ``output_dir``: ``row_count`` (one-line report), ``summary`` (CSV),
    ``null_counts`` (``column: count`` lines), ``embarked_missing`` and
    ``age_missing`` (one-line reports), ``embarked_values`` and ``age_values`` (one
    value per line), ``clean`` (CSV folder) and ``clean_single`` (CSV, one part file).
    """
    out = output_dir.rstrip("/")
    raw = _read_manifest(spark, input_path, input_format)
    df = cast_to_float(raw, FLOAT_COLUMNS)

    write_scalar_report(count_rows(df, "n_rows"), f"{out}/row_count", mode=mode)
    write_csv(describe_mixed(df), f"{out}/summary", mode)
    profile = materialize(null_profile(df))
    write_profile_report(profile, f"{out}/null_counts", mode)
    for name in ("embarked", "age"):
        one = profile.filter(F.col("column_name") == name).select("null_count")
        write_scalar_report(one, f"{out}/{name}_missing", mode=mode)
    for name in ("embarked", "age"):
        if name in df.columns:
            write_text_column(distinct_values(df, name), name, f"{out}/{name}_values", mode)

    clean = clean_rows(df)
    write_csv(clean, f"{out}/clean", mode)
    # The single-file copy is made from the written folder, not by recomputing.
    from marquee.sources.files import read_csv_text

    written = read_csv_text(spark, f"{out}/clean", clean.schema)
    write_csv(written, f"{out}/clean_single", mode, single_file=True)
    return written


def run_training_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    input_format: str = "csv",
    seed: int = SEED,
    mode: str = "errorifexists",
) -> DataFrame:
    """Fit on the train side of the clean rows, score the test side, report accuracy.

    Writes under ``output_dir``: ``model`` (the fitted pipeline) and ``accuracy`` (an
    ``Accuracy: value`` line). Returns ``n_test, accuracy, majority_rate``.
    """
    out = output_dir.rstrip("/")
    clean = clean_rows(_read_manifest(spark, input_path, input_format))
    train, _ = keyed_split(clean, ID, seed, TRAIN_SHARE)
    if train.isEmpty():
        # Nothing to learn from: no model and no accuracy to report.
        return spark.createDataFrame([], "n_test bigint, accuracy double, majority_rate double")
    forest, scored = _train_and_score(clean, seed)
    writer = forest.write().overwrite() if mode == "overwrite" else forest.write()
    writer.save(f"{out}/model")
    result = materialize(model.accuracy_summary(scored, LABEL))
    write_scalar_report(result.select("accuracy"), f"{out}/accuracy", label="Accuracy", mode=mode)
    return result


# -- the same results stated in SQL (DuckDB) -------------------------------------------

_ALL = ", ".join(MANIFEST_COLUMNS)
_COMPLETE = " AND ".join(
    f"{c} IS NOT NULL" + (" AND " + not_nan(c) if c in ("age", "fare") else "")
    for c in MANIFEST_COLUMNS
)
_FLOAT_SELECT = ", ".join(f"{c}::FLOAT AS {c}" if c in FLOAT_COLUMNS else c for c in MANIFEST_COLUMNS)

COMPLETE_SHARE_SQL = (
    f"SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE {_COMPLETE})::BIGINT AS n_complete, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE {_COMPLETE}))::DOUBLE / count(*) END AS share "
    f"FROM passengers"
)

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n_rows FROM passengers"

FIRST_ROWS_SQL = f"SELECT {_ALL} FROM passengers ORDER BY passenger_id LIMIT 5"

FLOAT_CAST_SQL = f"SELECT {_FLOAT_SELECT} FROM passengers"

MISSING_EMBARKED_SQL = f"SELECT {_ALL} FROM passengers WHERE embarked IS NULL"

MISSING_AGE_SQL = f"SELECT {_ALL} FROM passengers WHERE age IS NULL"

EMBARKED_VALUES_SQL = "SELECT DISTINCT embarked FROM passengers"

AGE_VALUES_SQL = "SELECT DISTINCT age::FLOAT AS age FROM passengers"

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM passengers"
    for i, c in enumerate(MANIFEST_COLUMNS)
)

NULL_REPORT_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}: ' || (count(*) FILTER (WHERE {c} IS NULL))::VARCHAR AS line FROM passengers"
    for i, c in enumerate(MANIFEST_COLUMNS)
)

CLEAN_ROWS_SQL = f"SELECT {_FLOAT_SELECT} FROM passengers WHERE {_COMPLETE}"

_PAIRS = [(x, y) for x in CORRELATED for y in CORRELATED]
MANIFEST_CORRELATIONS_SQL = (
    f"WITH c AS (SELECT * FROM passengers WHERE {_COMPLETE}) "
    + " UNION ALL ".join(
        f"SELECT '{x}' AS col_x, '{y}' AS col_y, "
        + ("1.0::DOUBLE AS corr" if x == y else
           f"CASE WHEN stddev_samp({x}) = 0 OR stddev_samp({y}) = 0 THEN NULL "
           f"ELSE covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END AS corr FROM c")
        for x, y in _PAIRS
    )
)

_NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _summary_sql() -> str:
    parts = []
    text_cols = ("name", "sex", "ticket", "cabin", "embarked")
    for c in MANIFEST_COLUMNS:
        src = f"{c}::FLOAT::DOUBLE" if c in FLOAT_COLUMNS else f"{c}::DOUBLE"
        if c in text_cols:
            x = (f"(CASE WHEN regexp_full_match(trim({c}), '{_NUMBER_RE}') "
                 f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)")
            parts.append(
                f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n_nonnull, avg({x}) AS mean, "
                f"stddev_samp({x}) AS stddev, NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, "
                f"min({c}) AS min_text, max({c}) AS max_text FROM passengers")
        else:
            parts.append(
                f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n_nonnull, avg({src}) AS mean, "
                f"stddev_samp({src}) AS stddev, min({src}) AS min_num, max({src}) AS max_num, "
                f"NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM passengers")
    return " UNION ALL ".join(parts)


SUMMARY_SQL = _summary_sql()

SPLIT_SIDES_SQL = (
    "SELECT passenger_id, CASE WHEN ('0x' || substr(md5('42:' || passenger_id::VARCHAR), 1, 13))::BIGINT "
    "/ 4503599627370496.0 < 0.7 THEN 'train' ELSE 'test' END AS side "
    f"FROM passengers WHERE {_COMPLETE}"
)

FEATURE_VECTORS_SQL = (
    "SELECT passenger_id, survived, [pclass::DOUBLE, age, sib_sp::DOUBLE, parch::DOUBLE, fare] AS features "
    f"FROM passengers WHERE {_COMPLETE}"
)

FEATURES_SKIP_INVALID_SQL = (
    "SELECT passenger_id, survived, [pclass::DOUBLE, age, sib_sp::DOUBLE, parch::DOUBLE, fare] AS features "
    f"FROM passengers WHERE pclass IS NOT NULL AND age IS NOT NULL AND {not_nan('age')} AND sib_sp IS NOT NULL "
    f"AND parch IS NOT NULL AND fare IS NOT NULL AND {not_nan('fare')}"
)

SURVIVAL_BY_GROUP_SQL = (
    "SELECT pclass, sex, count(*)::BIGINT AS n_passengers, sum(survived)::BIGINT AS n_survived, "
    "avg(survived::DOUBLE) AS survival_rate FROM passengers GROUP BY pclass, sex"
)
