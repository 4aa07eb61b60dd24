"""SQL fragments (DuckDB dialect) shared by the SQL statements of the query results."""

NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def num(col: str) -> str:
    """The lenient number rule: trimmed decimal or scientific text, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({col}), '{NUMBER_RE}') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END)")


def trunc_int(col: str) -> str:
    return f"TRY_CAST(trunc({num(col)}) AS INTEGER)"


def film_no(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '[0-9]{{1,18}}') "
            f"THEN TRY_CAST(trim({col}) AS BIGINT) END)")


def not_nan(col: str) -> str:
    """NaN test by text form; ``isnan`` can be mis-evaluated under filter pushdown."""
    return f"lower(CAST({col} AS VARCHAR)) <> 'nan'"
