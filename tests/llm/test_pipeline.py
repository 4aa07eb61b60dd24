"""The corpus pipeline over small made-up tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import simhash
from marquee.llm.common import is_held_out
from marquee.session import made_paths

STOCK = {"xx": "kolo mani tera supi lamo nite rusa peko".split(), "yy": "brzt flkk wrntz gkkl hmpf drrn knst vrrt".split()}
ITEM = "which of these five rivers flows through the most countries before it meets the sea"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """600 texts in two invented languages; "zorkface" is an invented insult."""
    rng, rows = random.Random(1), []
    for i in range(600):
        lang = rng.choice(["xx", "yy"])
        text = " ".join(rng.choice(STOCK[lang]) + str(rng.randint(0, 9)) * (k % 7 == 0) for k in range(60))
        rows.append((i, text + " zorkface" * (i % 6 == 0), lang, 7))
    rows += [(1001, rows[1][1], "xx", 7), (1002, rows[2][1] + " " + ITEM + ".", rows[2][2], 7), (1003, None, None, 7), (1004, "", None, 7)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, label int").write.parquet(f"{path}/documents.parquet")
    spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 6 == 0).cast("int").alias("toxic")).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_drops_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.collect()}
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert ids(docs) - ids(clean) == set(range(0, 600, 6)) and clean.columns == docs.columns
    known = corpus_pipeline.drop_undetermined(spark, clean, folder)
    assert ids(clean) - ids(known) <= {1003, 1004} and known.columns == docs.columns
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert 1001 in ids(docs) - ids(single) and len({1003, 1004} & ids(single)) == 1 and single.columns == docs.columns
    assert ids(docs) - ids(corpus_pipeline.drop_contaminated(spark, docs, folder)) == {1002}
    encoded = corpus_pipeline.encode(spark, docs, folder)
    assert encoded.count() == docs.count() and encoded.where("doc_id = 1003").first().piece_ids == []


def test_run_applies_all_stages_and_keeps_no_copies(spark, folder):
    before = len(made_paths())
    got = corpus_pipeline.run(spark, folder)
    assert 480 < got.count() < 502 and all(r.doc_id % 6 or r.doc_id > 600 for r in got.collect())
    assert len(made_paths()) == before + 1
    root = os.path.dirname(made_paths()[-1].removeprefix("file:"))
    assert not [n for n in os.listdir(root) if n.startswith(("toxicity-", "near_duplicates-"))]


def test_stages_take_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    assert all(stage(spark, none, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_held_out_rows_are_a_third_by_checksum(spark):
    import zlib

    rows = spark.range(300).select("id", is_held_out("id").alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 3 == 1) for r in rows) and 60 < sum(r.h for r in rows) < 140


def test_texts_are_not_shuffled_to_drop_near_duplicates(spark):
    """The list of rows that stay is too long to be sent as numbers here, but not as bits."""
    rng = random.Random(2)
    texts = [" ".join(rng.choices(STOCK["xx"], k=20)) + f" {i}" for i in range(6000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[:50])], "doc_id long, text string").coalesce(1)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12k")
    try:
        single = simhash.drop_near_duplicates(docs, max_bits=0)
        plan = single._jdf.queryExecution().executedPlan().toString()
        kept = {r.doc_id for r in single.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    first = {}
    for r in simhash.fingerprints(docs).collect():
        first[r.fp] = min(r.id, first.get(r.fp, r.id))
    assert kept == set(first.values())
