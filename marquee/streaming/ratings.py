"""Structured Streaming jobs over rating deliveries.

Deliveries land as Parquet files in a folder, in ``received_at`` order. Three jobs:

- ``start_ingest``: merge every micro-batch into the append-only ratings table, one
  row per ``rating_id`` from its earliest delivery. Each batch commits atomically under
  the stream's own id and the batch number, so several streams, or a stream with a new
  checkpoint, can write to one table. It skips ids the table already holds, so a restart that replays a batch
  neither loses nor doubles an event. Progress lives in the checkpoint folder.
- ``start_counts``: the same ingest, plus a totals table with one row per batch: what the
  batch added in distinct events, late events (earliest delivery more than an hour after
  the rating) and events without a rating. The running totals are their sums.
- ``start_hourly_windows``: hourly counts by event time with a two-hour watermark on
  ``rated_at``; events later than the watermark are dropped, and a window is emitted
  once the watermark passes its end. Duplicates within the watermark count once.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.plans.ratings import is_late, merge_deliveries
from marquee.sinks.table import AppendOnlyTable
from marquee.sources.schemas import RATINGS_SCHEMA

# The zone-less epoch, for moving between wall-clock values and instants.
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("n_late", T.LongType()),
        T.StructField("n_no_rating", T.LongType()),
    ]
)


def delivery_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The delivery folder as a stream, with the declared schema (no inference)."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def with_trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_stateful(spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None) -> StreamingQuery:
    """Start a query whose state is split in at most ``state_partitions``, by default the session's
    shuffle partitions. Every batch loads and stores all of them, however few rows it has, and a
    restart keeps the number that the checkpoint names."""
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, str(min(int(usual), state_partitions or int(usual))))
    try:
        return writer.start()  # takes its own copy of the session's settings
    finally:
        spark.conf.set(key, usual)


def _commit_id(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Name of a batch's commit: batch numbers start again with a new checkpoint, but the
    id that Spark keeps in the checkpoint belongs to one stream for good."""
    meta = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return f"{json.loads(meta)['id']}-{batch_id:012d}"


def start_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Merge deliveries into ``table_path`` batch by batch; restartable."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the batch twice (its id ranges, then its rows): keep it.
        batch.persist()
        try:
            merge_deliveries(batch.sparkSession, batch, table_path, _commit_id(batch.sparkSession, checkpoint, batch_id))
        finally:
            batch.unpersist()

    writer = (
        delivery_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, interval).start()


def start_counts(
    spark: SparkSession,
    source: str,
    table_path: str,
    totals_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Ingest as ``start_ingest`` and append what each batch added to the totals."""
    totals = AppendOnlyTable(spark, totals_path, TOTALS_SCHEMA)

    def merge_and_count(batch: DataFrame, batch_id: int) -> None:
        cid = _commit_id(batch.sparkSession, checkpoint, batch_id)
        if totals.has_commit(cid):
            return
        batch.persist()
        try:
            inserted = merge_deliveries(batch.sparkSession, batch, table_path, commit_id=cid)
        finally:
            batch.unpersist()
        added = inserted.agg(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(is_late(1)).alias("n_late"),
            F.count_if(F.col("rating").isNull()).alias("n_no_rating"),
        )
        totals.append(added, cid)

    writer = (
        delivery_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(merge_and_count)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, interval).start()


def latest_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The running totals, ``n_events, n_late, n_no_rating``; no row before the first batch."""
    t = AppendOnlyTable(spark, totals_path, TOTALS_SCHEMA).read()
    names = ["n_events", "n_late", "n_no_rating"]
    return t.agg(*[F.sum(c).alias(c) for c in names]).where("n_events IS NOT NULL")


def clock_micros(column: str) -> Column:
    """Microseconds from the zone-less epoch to a zone-less time."""
    return F.expr(
        f"unix_date(to_date({column})) * 86400000000L"
        f" + (hour({column}) * 3600L + minute({column}) * 60L) * 1000000L"
        f" + CAST(date_part('SECOND', {column}) * 1000000 AS BIGINT)"
    )


def hourly_windows(events: DataFrame, watermark: str = "2 hours") -> DataFrame:
    """Hourly counts by ``rated_at``, watermarked; duplicates within it count once.

    Watermarks need a zoned timestamp. The zone-less ``rated_at`` is mapped to the
    instant with the same UTC clock reading, built from its date and clock fields (a
    cast would go through the session time zone and shift across daylight-saving
    changes), and the window bounds are mapped back by zone-less arithmetic: windows
    start on whole clock hours in any session.
    """
    return (
        events.withColumn("event_time", F.timestamp_micros(clock_micros("rated_at")))
        .withWatermark("event_time", watermark)
        .dropDuplicatesWithinWatermark(["rating_id"])
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .select(
            F.expr(f"timestampadd(MICROSECOND, unix_micros(window.start), {EPOCH})").alias("window_start"),
            F.expr(f"timestampadd(MICROSECOND, unix_micros(window.end), {EPOCH})").alias("window_end"),
            "n_ratings",
        )
    )


def start_hourly_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    watermark: str = "2 hours",
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Hourly windows appended to a Parquet folder (exactly once via the file sink log)."""
    agg = hourly_windows(delivery_stream(spark, source, files_per_batch), watermark)
    writer = (
        agg.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return start_stateful(spark, with_trigger(writer, available_now, interval), state_partitions)
