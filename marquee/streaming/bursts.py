"""Bursts of ratings, reported while the stream runs.

``size`` events of one user are dense when the last was made at most ``span`` after the first.
Dense sets that share an event are one burst. Events that arrive more than an hour after they
were made are left out, so once the stream has reached a time, everything made more than an
hour before is known, and a burst is reported as soon as no such event could extend it.

The state of a user holds the events that may still matter, and of an open burst only its start
and size. It lives in the checkpoint with the stream's progress.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from marquee.plans.ratings import is_late
from marquee.streaming.ratings import EPOCH, clock_micros, delivery_stream, start_stateful, with_trigger

HOUR = 3_600_000_000
BURST = "user_id long, started long, ended long, n_ratings long"
STATE = "times array<long>, ids array<long>, joined array<boolean>, started long, n long"


def finished(events: list[tuple[int, int, bool]], started: int, n: int, before: int | None, size: int, span: int) -> tuple[list, list, int, int]:
    """Bursts that are over, then the events, start and size that stay open.

    ``events`` are (time, id, whether a dense set has this and the next event) in order; the first
    goes on with the open burst of ``n`` events, if that is above 0. Events made before ``before``
    meet no new ones; None ends all.
    """
    joined = [j for _, _, j in events]  # sets with events that are gone by now are known from before
    for i in range(len(events) - size + 1):
        if events[i + size - 1][0] - events[i][0] <= span:
            joined[i:i + size - 1] = [True] * (size - 1)
    out, at = [], 0
    while at < len(events) and (before is None or events[at][0] < before):
        time = events[at][0]
        if n or joined[at]:
            started, n = (started, n + 1) if n else (time, 1)
            if not joined[at]:
                out.append((started, time, n))
                n = 0
        at += 1
    return out, [(t, i, j) for (t, i, _), j in zip(events[at:], joined[at:], strict=True)], started, n


def start_bursts(spark: SparkSession, source: str, output: str, checkpoint: str, size: int = 3, span_minutes: int = 60,
                 files_per_batch: int | None = None, available_now: bool = True, interval: str = "1 minute",
                 state_partitions: int | None = None) -> StreamingQuery:
    """Append every burst that is over to the Parquet folder ``output``; restartable."""
    if size < 2:
        raise ValueError("a burst has two events or more")
    span = span_minutes * 60_000_000

    def update(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        times, ids, joined, started, n = state.get if state.exists else ([], [], [], 0, 0)
        events = {i: (t, i, j) for t, i, j in zip(times, ids, joined, strict=True)}
        for frame in frames:
            for i, t in zip(frame["rating_id"].tolist(), frame["rated"].tolist(), strict=True):
                events.setdefault(i, (t, i, False))
        out, ordered, started, n = finished(sorted(events.values()), started, n, 1000 * state.getCurrentWatermarkMs() - HOUR - span, size, span)
        if ordered:
            state.update((*map(list, zip(*ordered, strict=True)), started, n))
            state.setTimeoutTimestamp(max((ordered[0][0] + HOUR + span) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        if out:  # most users have no burst in a batch
            yield pd.DataFrame([(key[0], *b) for b in out], columns=["user_id", "started", "ended", "n_ratings"], dtype="int64")

    # deliveries come in order; a second's delay keeps those that arrive at the same time as the last
    events = (delivery_stream(spark, source, files_per_batch).withColumn("received", F.timestamp_micros(clock_micros("received_at")))
              .withWatermark("received", "1 second").where(~is_late(1)).select("user_id", "rating_id", clock_micros("rated_at").alias("rated"), "received"))
    bursts = events.groupBy("user_id").applyInPandasWithState(update, BURST, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    writer = bursts.writeStream.outputMode("append").format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return start_stateful(spark, with_trigger(writer, available_now, interval), state_partitions)


def all_bursts(spark: SparkSession, output: str, checkpoint: str, size: int = 3, span_minutes: int = 60) -> DataFrame:
    """``user_id, started_at, ended_at, n_ratings``: the reported bursts, and those that the stopped
    stream's state still holds open, as if no event followed."""
    reported = spark.read.schema(BURST).parquet(output)
    state = spark.read.format("statestore").load(checkpoint).select("key.user_id", "value.groupState.*")

    def close(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = [(r.user_id, *b) for r in frame.itertuples() for b in finished(
                list(zip(r.times.tolist(), r.ids.tolist(), r.joined.tolist(), strict=True)), r.started, r.n, None, size, span_minutes * 60_000_000)[0]]
            yield pd.DataFrame(out, columns=["user_id", "started", "ended", "n_ratings"]).astype("int64")

    at = lambda c: F.expr(f"timestampadd(MICROSECOND, {c}, {EPOCH})")
    return reported.union(state.mapInPandas(close, BURST)).select("user_id", at("started").alias("started_at"), at("ended").alias("ended_at"), "n_ratings")
