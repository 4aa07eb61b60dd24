import random

import pytest
from pyspark.sql import functions as F

from marquee.sources.schemas import RATINGS_SCHEMA
from marquee.streaming import bursts


def expected(times, size, span):
    """Dense runs of the sorted times, merged where they share an event."""
    runs = []
    for i in range(len(times) - size + 1):
        if times[i + size - 1] - times[i] <= span:
            if runs and runs[-1][1] >= i:
                runs[-1][1] = i + size - 1
            else:
                runs.append([i, i + size - 1])
    return [(times[a], times[b], b - a + 1) for a, b in runs]


@pytest.mark.parametrize("size", [2, 3, 5])
def test_bursts_do_not_depend_on_batches(size):
    rng = random.Random(size)
    for _ in range(200):
        times = sorted(rng.randint(0, 300) for _ in range(rng.randint(0, 40)))
        events, started, n, out, held = [(t, i, False) for i, t in enumerate(times)], 0, 0, [], []
        for horizon in [*sorted(rng.sample(range(400), 5)), None]:
            held = held + [e for e in events if horizon is None or e[0] < horizon]
            events = [e for e in events if horizon is not None and e[0] >= horizon]
            done, held, started, n = bursts.finished(held, started, n, None if horizon is None else horizon - 20, size, 20)
            out += done
        assert out == expected(times, size, 20)


def test_stream_reports_bursts_and_restarts(spark, tmp):
    """Made-up deliveries of two users; the stream is stopped and started again between files."""
    rng = random.Random(1)
    rows = []
    for i in range(240):
        rated = rng.randint(0, 3000)
        rows.append((i, i % 2, rated, rated + rng.choice([0, 5, 60, 61, 500])))
        if i % 9 == 0:  # delivered again
            rows.append((*rows[-1][:3], rows[-1][3] + rng.choice([0, 30, 700])))
    rows.sort(key=lambda r: r[3])
    at = lambda c: F.expr(f"timestampadd(MINUTE, {c}, timestamp_ntz'2024-03-30 20:00:00')")
    for k in range(4):
        part = spark.createDataFrame(rows[k * len(rows) // 4:(k + 1) * len(rows) // 4], "rating_id long, user_id long, a int, b int").coalesce(1)
        part = part.select("rating_id", "user_id", F.lit(1).alias("movie_id"), F.lit(4.0).alias("rating"), at("a").alias("rated_at"), at("b").alias("received_at"))
        part.select(*[F.col(f.name).cast(f.dataType) for f in RATINGS_SCHEMA]).write.mode("append").parquet(f"{tmp}/in")
        bursts.start_bursts(spark, f"{tmp}/in", f"{tmp}/out", f"{tmp}/checkpoint").awaitTermination()
    reported = spark.read.parquet(f"{tmp}/out").count()
    first = {}
    for i, user, rated, received in rows:
        first.setdefault(i, (user, rated, received - rated <= 60))
    want = [(u, *b) for u in (0, 1) for b in expected(sorted(r for user, r, timely in first.values() if timely and user == u), 3, 60)]
    minutes = lambda c: F.timestamp_diff("MINUTE", at("0"), F.col(c))
    got = bursts.all_bursts(spark, f"{tmp}/out", f"{tmp}/checkpoint").select("user_id", minutes("started_at"), minutes("ended_at"), "n_ratings")
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert 0 < reported < len(want) + 1
