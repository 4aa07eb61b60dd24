import json
import os

import pytest
from pyspark.sql import types as T

from marquee.sinks import AppendOnlyTable, write_by_format, write_text_column
from marquee.sources import read_csv_inferred, read_json_records

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ["id", "title", "note"]])

# Made-up records with the awkward shapes real CSV exports carry.
AWKWARD = [
    ("1", 'He said ""hi""', "a,b"),
    ("2", "line one\nline two", "  padded  "),
    ("3", None, ""),
    ("4", "", None),
    ("5", "café \U0001F600", 'quote " inside'),
]


def test_inferred_csv_types(spark, tmp):
    path = os.path.join(tmp, "m.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,age,fare,name\n1,22.0,7.25,"Doe, Mr. ""Jo"""\n2,,NaN,Roe\n3,0.42,8.05,Poe\n')
    df = read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "double", "string"]
    rows = sorted(df.collect())
    assert rows[0].name == 'Doe, Mr. "Jo"'
    assert rows[1].age is None and rows[1].fare != rows[1].fare


def test_json_union_of_keys(spark, tmp):
    path = os.path.join(tmp, "docs.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump([{"title": "A", "year": 2011, "genre": "Horror"},
                   {"title": "B", "genres": ["Drama"], "extract": "xé"}], fh, indent=2)
    df = read_json_records(spark, path)
    assert sorted(df.columns) == ["extract", "genre", "genres", "title", "year"]
    rows = {r.title: r for r in df.collect()}
    assert rows["A"].genres is None and rows["B"].genre is None and rows["B"].extract == "xé"
    assert dict(df.dtypes)["year"] == "bigint"


def test_text_sink_writes_null_as_empty_line(spark, tmp):
    df = spark.createDataFrame([("a",), (None,), ("  b ",)], "t string").coalesce(1)
    path = os.path.join(tmp, "t")
    write_text_column(df, "t", path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["", "  b ", "a"]


def test_sink_by_format(spark, tmp):
    df = spark.createDataFrame([("a", 1)], "s string, n int")
    write_by_format(df, os.path.join(tmp, "c"), "csv")
    write_by_format(df.select("s"), os.path.join(tmp, "t"), "text")
    with pytest.raises(ValueError):
        write_by_format(df, os.path.join(tmp, "x"), "xml")
    with pytest.raises(ValueError):
        write_by_format(df, os.path.join(tmp, "y"), "text")


def test_append_only_table_commits_once(spark, tmp):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = AppendOnlyTable(spark, os.path.join(tmp, "tbl"), schema)
    assert table.read().count() == 0
    rows = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    table.append(rows, "0001")
    table.append(rows, "0001")  # a retried commit writes nothing
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "b")]
    # A staging folder left by a stopped run is invisible to readers.
    rows.write.parquet(os.path.join(tmp, "tbl", "_staging", "stopped"))
    assert table.read().count() == 2


def test_json_ingest_round_trip_on_odd_rows(spark, odd_folder, tmp):
    import math

    from helpers import bag
    from marquee.plans.docs import ingest_docs
    from marquee.sources import DOCS_SCHEMA

    src = spark.read.parquet(f"{odd_folder}/movie_docs.parquet")
    rows = [r.asDict() for r in src.collect()]
    folder = os.path.join(tmp, "json")
    os.makedirs(folder)
    for part in range(3):
        objs = [{k: v for k, v in r.items() if v is not None and not (isinstance(v, float) and math.isnan(v))}
                for r in rows[part::3]]
        with open(os.path.join(folder, f"part-{part}.json"), "w", encoding="utf-8") as fh:
            json.dump(objs, fh, indent=2, ensure_ascii=False)
    got = ingest_docs(spark, folder, os.path.join(tmp, "table"), columns=DOCS_SCHEMA.names)
    assert got.columns == DOCS_SCHEMA.names
    assert dict(got.dtypes) == dict(src.dtypes)
    assert bag(got.collect()) == bag(src.collect())
