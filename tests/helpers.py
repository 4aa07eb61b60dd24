import math

import duckdb

TABLES = ["movie_records", "movie_docs", "passengers", "ratings"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    """Rows as an order-free, float-tolerant multiset."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck_over(folder):
    """DuckDB with the tables of a folder as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
