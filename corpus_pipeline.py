"""Corpus pipeline: from crawled documents to token ids for training.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with their
columns unchanged; the last returns ids. ``sf_dir`` holds the tables that stages learn from
or compare with. Between stages the documents are written to the shared folder and read
again, so a lost executor never sends a stage back to the start.

Every stage judges row by row: a null text counts as an empty one, repeated rows and null ids are
rows like others, and an empty table gives an empty result. Of repeated rows, the near-duplicate
stage keeps one.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontaminate, language, pieces, simhash, toxicity
from marquee.llm.common import id_and_text, is_held_out, keep_rows
from marquee.session import keep_latest, land, made_paths


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents whose toxicity score is 0.7 or more."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out()).select(F.col("doc_id").alias("id"), "toxic")
    index = spark.sparkContext.broadcast(toxicity.fit_on(id_and_text(docs, "doc_id", "text"), labels))
    return keep_rows(docs, "text", lambda texts: [index.value.score(t, k=15)[0] < 0.7 for t in texts])


def drop_undetermined(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that no known language fits with a probability of one half."""
    labels = docs.where(~is_held_out()).select(F.col("doc_id").alias("id"), "lang")
    fitted = language.fit_on(id_and_text(docs, "doc_id", "text"), labels)
    if not fitted.labels:  # nothing to learn from, so nothing to reject by
        return docs
    model = spark.sparkContext.broadcast(fitted)
    return keep_rows(docs, "text", lambda texts: model.value.predict(texts)[1] >= 0.5 if texts else [])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    model = pieces.PieceModel.parse((Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes())
    return pieces.encode(docs, model)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of all documents that every stage keeps. Once a stage's result is stored, what it
    was made from is deleted."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), len(made_paths())
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name)
        keep_latest(spark, before)
    return docs
