import json
import os

import pytest
from pyspark.errors import AnalysisException

from marquee.plans import catalog, docs, manifest
from marquee.sources import CATALOG_COLUMNS

HEADER = ",".join(CATALOG_COLUMNS)

# Made-up catalog lines: padded and scientific amounts, n/a, a zero budget, a float-edge
# pair, a repeated title, a null title, an Arabic-Indic digit, and one record whose
# fields sit one column off (a date where the id belongs).
CATALOG_CSV = "\n".join([
    HEADER,
    '1,Harbor 2,Harbor 2,en,2012-05-01, 100 ,200,1.5,90.0,6.5,10,Drama,"A ""quoted"" plot, with comma",Released,False',
    '2,Harbor 2,Harbor 2,en,05/01/2012,1.5E+02,100,2.5,95.0,7.0,20,Drama,"Line one\nline two",Released,False',
    "3,Quiet,Quiet,fr,1998-12-20120,n/a,500,0.5,80.0,5.0,3,,Short,Released,True",
    "4,Zero,Zero,en,2001-01-01,0,50,0.1,70.0,4.0,1,Comedy,,Rumored,False",
    "5,Edge,Edge,en,2005,16777216,16777217,0.2,60.0,3.0,2,Comedy,x,Released,False",
    "6,,,en,2010-01-01,10,20,0.2,60.0,3.0,2,Comedy,x,Released,False",
    "7,Cairo ٣,Cairo ٣,ar,2011-01-01,10,5,0.2,60.0,3.0,2,Drama,x,Released,False",
    "2016-10-14,0,Prose spilled,en,50,x,y,z,w,v,u,t,s,r,q",
])


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text + "\n")


def test_catalog_job_from_csv(spark, tmp):
    src = os.path.join(tmp, "catalog.csv")
    write(src, CATALOG_CSV)
    out = os.path.join(tmp, "out")
    s = catalog.run_catalog_job(spark, src, out).first()
    # Profitable: 1 (200 > 100), 3? no (n/a), 4 (50 > 0), 5 (float edge), 6 (null title).
    # Record 2 has budget 150 > revenue 100; record 7 has 5 < 10.
    # Digit titles: both "Harbor 2" records and the misparsed record's title "0".
    assert (s.n_records, s.n_2012, s.n_profitable, s.n_digit_titles) == (8, 3, 4, 3)
    # Joined pairs: "Harbor 2" has 2 records and 1 profitable -> 2; "Zero" 1; "Edge" 1.
    assert s.n_joined == 4
    for name in ("profitable", "digit_titles", "joined", "joined_recast"):
        parts = [f for f in os.listdir(f"{out}/{name}") if f.endswith(".csv")]
        assert parts
    assert spark.read.text(f"{out}/num_records").first().value == "8"
    assert spark.read.text(f"{out}/num_2012").first().value == "3"
    with pytest.raises(AnalysisException):
        catalog.run_catalog_job(spark, src, out)


def test_catalog_typed_ingest_sets_misparsed_records_aside(spark, tmp):
    src = os.path.join(tmp, "catalog.csv")
    write(src, CATALOG_CSV)
    table, quarantine = os.path.join(tmp, "typed"), os.path.join(tmp, "bad")
    catalog.ingest_catalog(spark, src, table, quarantine)
    typed = spark.read.parquet(table)
    assert typed.count() == 7 and dict(typed.dtypes)["movie_id"] == "bigint"
    rows = {r.movie_id: r for r in typed.collect()}
    assert rows[1].budget == 100.0 and rows[2].budget == 150.0 and rows[3].budget is None
    assert rows[3].adult is True and rows[1].adult is False
    assert rows[2].overview == "Line one\nline two" and rows[1].overview == 'A "quoted" plot, with comma'
    assert rows[6].title is None
    bad = spark.read.parquet(quarantine).collect()
    assert [r.movie_id for r in bad] == ["2016-10-14"]


def test_docs_job_from_json(spark, tmp):
    src = os.path.join(tmp, "docs")
    os.makedirs(src)
    # Made-up film records over two files; keys with null values are left out.
    with open(os.path.join(src, "a.json"), "w", encoding="utf-8") as fh:
        json.dump([{"title": "B", "year": 2011, "genre": "Horror", "extract": "abc"},
                   {"title": "A", "year": 2011, "genre": "horror", "extract": "xyz"}], fh, indent=2)
    with open(os.path.join(src, "b.json"), "w", encoding="utf-8") as fh:
        json.dump([{"title": "C", "year": 2011, "genres": ["Horror"], "extract": "a\U0001F600"},
                   {"year": 2012, "extract": None}], fh, indent=2)
    out = os.path.join(tmp, "out")
    s = docs.run_docs_job(spark, src, out).first()
    assert (s.n_horror_2011, s.longest_title, s.longest_length) == (1, "A", 3)
    lines = [r.value for r in spark.read.text(f"{out}/even_odd").collect()]
    assert sorted(float(v) for v in lines) == sorted([0.0, 1.0, 1.0, 9.0, 2.0, 25.0, 3.0, 49.0, 4.0, 81.0])
    assert spark.read.text(f"{out}/longest_title").first().value == "A"
    exported = spark.read.option("header", True).csv(f"{out}/horror_2011").collect()
    assert [r.title for r in exported] == ["B"]


def test_manifest_job_from_csv_is_idempotent(spark, tmp, sf001):
    src = os.path.join(tmp, "manifest")
    spark.read.parquet(f"{sf001}/passengers.parquet").repartition(3).write.option("header", True) \
        .option("escape", '"').csv(src)
    out = os.path.join(tmp, "out")
    clean = manifest.run_manifest_job(spark, src, out)
    n = clean.count()
    assert n > 0 and dict(clean.dtypes)["age"] == "float"
    single = [f for f in os.listdir(f"{out}/clean_single") if f.endswith(".csv")]
    assert len(single) == 1
    again = manifest.run_manifest_job(spark, f"{out}/clean", os.path.join(tmp, "out2"))
    assert again.count() == n
    lines = [r.value for r in spark.read.text(f"{out}/null_counts").collect()]
    assert lines[0].startswith("passenger_id: ") and len(lines) == 12


def test_command_line_runs_a_job(spark, tmp):
    from marquee.__main__ import parse, run

    src = os.path.join(tmp, "catalog.csv")
    write(src, CATALOG_CSV)
    out = os.path.join(tmp, "out")
    run(parse(["catalog-report", src, out]), spark)
    assert spark.read.text(f"{out}/num_records").first().value == "8"
    run(parse(["catalog-report", src, out, "--overwrite"]), spark)
    with pytest.raises(SystemExit):
        parse(["catalog-report", src])
