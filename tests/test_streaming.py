import datetime as dt
import os


from marquee.plans.ratings import merge_deliveries, merge_delivery_folder, ratings_table
from marquee.sources.schemas import RATINGS_SCHEMA
from marquee.streaming import latest_totals, start_counts, start_hourly_windows, start_ingest

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def h(x):
    return T0 + dt.timedelta(hours=x)


# Made-up delivery files, in arrival order. Event 2 arrives twice in file 1 (identical
# copy) and again in file 3 (a later redelivery); event 5 is late (rated 30 hours
# before it arrives); event 6 has no rating value.
FILES = [
    [(1, 10, 1, 4.0, h(0), h(0.1)), (2, 11, 1, 3.5, h(0.5), h(0.6)), (2, 11, 1, 3.5, h(0.5), h(0.6))],
    [(3, 12, 2, 5.0, h(1), h(1.1)), (4, 10, 1, 10.0, h(2), h(2.2))],
    [(2, 11, 1, 3.5, h(0.5), h(3.0)), (5, 13, 3, 1.0, h(-27), h(3.1)), (6, 14, 2, None, h(3), h(3.2))],
    [(7, 10, 1, 2.0, h(6), h(6.1))],
]


def write_deliveries(spark, folder, files=FILES):
    for rows in files:
        spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def table_rows(spark, path):
    return sorted(tuple(r) for r in ratings_table(spark, path).read().collect())


EXPECTED_IDS = [1, 2, 3, 4, 5, 6, 7]


def test_merge_keeps_earliest_delivery_and_is_rerunnable(spark, tmp):
    src, table = os.path.join(tmp, "in"), os.path.join(tmp, "table")
    write_deliveries(spark, src)
    first = merge_delivery_folder(spark, src, table)
    rows = sorted(tuple(r) for r in first.collect())
    assert [r[0] for r in rows] == EXPECTED_IDS
    assert [r for r in rows if r[0] == 2][0][5] == h(0.6)
    again = merge_delivery_folder(spark, src, table)
    assert sorted(tuple(r) for r in again.collect()) == rows
    # Merging a subset that is already in the table inserts nothing.
    part = spark.createDataFrame(FILES[1], RATINGS_SCHEMA)
    assert merge_deliveries(spark, part, table).count() == 0


def test_stream_ingest_survives_a_restart(spark, tmp):
    src, table, ckpt = (os.path.join(tmp, n) for n in ("in", "table", "ckpt"))
    write_deliveries(spark, src, FILES[:2])
    start_ingest(spark, src, table, ckpt, files_per_batch=1).awaitTermination()
    mid = table_rows(spark, table)
    assert [r[0] for r in mid] == [1, 2, 3, 4]
    # More files arrive; the restarted query resumes from its checkpoint.
    write_deliveries(spark, src, FILES[2:])
    start_ingest(spark, src, table, ckpt, files_per_batch=1).awaitTermination()
    rows = table_rows(spark, table)
    assert [r[0] for r in rows] == EXPECTED_IDS
    assert [r for r in rows if r[0] == 2][0][5] == h(0.6)


def test_replayed_batch_is_not_written_twice(spark, tmp):
    src, table = os.path.join(tmp, "in"), os.path.join(tmp, "table")
    write_deliveries(spark, src)
    batch = spark.read.schema(RATINGS_SCHEMA).parquet(src)
    merge_deliveries(spark, batch, table, commit_id="000000000000")
    merge_deliveries(spark, batch, table, commit_id="000000000000")
    merge_deliveries(spark, batch, table, commit_id="000000000001")
    assert [r[0] for r in table_rows(spark, table)] == EXPECTED_IDS


def test_stream_counts(spark, tmp):
    src = os.path.join(tmp, "in")
    write_deliveries(spark, src)
    totals = os.path.join(tmp, "totals")
    q = start_counts(spark, src, os.path.join(tmp, "table"), totals, os.path.join(tmp, "ckpt"),
                     files_per_batch=1)
    q.awaitTermination()
    row = latest_totals(spark, totals).first()
    assert (row.n_events, row.n_late, row.n_no_rating) == (7, 1, 1)
    # A rerun from the same checkpoint finds nothing new and keeps the totals.
    start_counts(spark, src, os.path.join(tmp, "table"), totals, os.path.join(tmp, "ckpt")).awaitTermination()
    assert tuple(latest_totals(spark, totals).first()) == (7, 1, 1)


def test_hourly_windows_drop_events_behind_the_watermark(spark, tmp):
    src, out = os.path.join(tmp, "in"), os.path.join(tmp, "out")
    write_deliveries(spark, src)
    # A final far-future event moves the watermark past every earlier window.
    write_deliveries(spark, src, [[(99, 1, 1, 1.0, h(48), h(48))]])
    start_hourly_windows(spark, src, out, os.path.join(tmp, "ckpt"), files_per_batch=1).awaitTermination()
    got = {(r.window_start, r.n_ratings) for r in spark.read.parquet(out).collect()}
    # Event 5 (rated 27 hours before the stream's clock) is dropped; the copies of
    # event 2 count once.
    assert got == {(h(0), 2), (h(1), 1), (h(2), 1), (h(3), 1), (h(6), 1)}


def test_state_is_split_as_asked(spark, tmp):
    src, ckpt = os.path.join(tmp, "in"), os.path.join(tmp, "ckpt")
    write_deliveries(spark, src, FILES[:1])
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    start_hourly_windows(spark, src, os.path.join(tmp, "out"), ckpt, state_partitions=2).awaitTermination()
    assert sorted(d for d in os.listdir(os.path.join(ckpt, "state", "0")) if d.isdigit()) == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_merge_reads_only_the_id_ranges_of_the_batch(spark, tmp):
    table = os.path.join(tmp, "table")
    first = spark.createDataFrame([(i, 1, 1, 3.0, h(0), h(0)) for i in range(0, 40)], RATINGS_SCHEMA)
    merge_deliveries(spark, first, table, id_range_width=10)
    commit = [d for d in os.listdir(table) if d.startswith("commit=")][0]
    assert sorted(d for d in os.listdir(os.path.join(table, commit)) if d.startswith("id_range=")) == [
        "id_range=0", "id_range=1", "id_range=2", "id_range=3"]
    # A batch in range 3 with one id already present and one new id.
    batch = spark.createDataFrame([(35, 1, 1, 3.0, h(0), h(5)), (45, 1, 1, 3.0, h(1), h(1))], RATINGS_SCHEMA)
    inserted = merge_deliveries(spark, batch, table, id_range_width=10).collect()
    assert [r.rating_id for r in inserted] == [45]
    known = ratings_table(spark, table, 10).read_partitioned().filter("id_range IN (3, 4)")
    formatted = spark._jvm.PythonSQLUtils.explainString(known._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(id_range" in formatted or "PartitionFilters: [id_range" in formatted
    assert sorted(r.rating_id for r in ratings_table(spark, table, 10).read().collect()) == list(range(40)) + [45]


def test_stream_counts_survive_a_restart(spark, tmp):
    src, table, totals, ckpt = (os.path.join(tmp, n) for n in ("in", "table", "totals", "ckpt"))
    write_deliveries(spark, src, FILES[:2])
    start_counts(spark, src, table, totals, ckpt, files_per_batch=1).awaitTermination()
    assert tuple(latest_totals(spark, totals).first()) == (4, 0, 0)
    write_deliveries(spark, src, FILES[2:])
    start_counts(spark, src, table, totals, ckpt, files_per_batch=1).awaitTermination()
    assert tuple(latest_totals(spark, totals).first()) == (7, 1, 1)
    per_batch = sorted(tuple(r) for r in spark.read.parquet(totals).select("batch_id", "n_events").collect())
    # File 1 holds events 1 and 2 (twice); file 3 repeats event 2 and adds 5 and 6.
    assert [n for _, n in per_batch] == [2, 2, 2, 1]


def test_hourly_windows_restart_gives_the_same_windows(spark, tmp):
    far = [[(99, 1, 1, 1.0, h(48), h(48))]]
    one, two = os.path.join(tmp, "one"), os.path.join(tmp, "two")
    write_deliveries(spark, os.path.join(one, "in"), FILES + far)
    start_hourly_windows(spark, os.path.join(one, "in"), os.path.join(one, "out"), os.path.join(one, "ckpt"),
                         files_per_batch=1).awaitTermination()
    # The same deliveries, with a stop and a restart after the second file.
    write_deliveries(spark, os.path.join(two, "in"), FILES[:2])
    start_hourly_windows(spark, os.path.join(two, "in"), os.path.join(two, "out"), os.path.join(two, "ckpt"),
                         files_per_batch=1).awaitTermination()
    write_deliveries(spark, os.path.join(two, "in"), FILES[2:] + far)
    start_hourly_windows(spark, os.path.join(two, "in"), os.path.join(two, "out"), os.path.join(two, "ckpt"),
                         files_per_batch=1).awaitTermination()
    a = sorted(tuple(r) for r in spark.read.parquet(os.path.join(one, "out")).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(os.path.join(two, "out")).collect())
    assert a == b and a


def test_earliest_delivery_keeps_a_null_rating(spark):
    from marquee.plans.ratings import one_per_event

    # The first delivery has no rating; a later one (made up here) carries a value.
    rows = [(1, 10, 1, None, h(0), h(1)), (1, 10, 1, 5.0, h(0), h(2)), (2, 11, 1, 3.0, h(0), h(3)),
            (2, 11, 1, 3.0, h(0), h(3))]
    got = sorted(tuple(r) for r in one_per_event(spark.createDataFrame(rows, RATINGS_SCHEMA)).collect())
    assert got == [(1, 10, 1, None, h(0), h(1)), (2, 11, 1, 3.0, h(0), h(3))]


def test_hourly_windows_start_on_clock_hours_in_any_time_zone(spark, tmp):
    src, out = os.path.join(tmp, "in"), os.path.join(tmp, "out")
    write_deliveries(spark, src, [[(1, 1, 1, 1.0, h(0.25), h(0.3)), (2, 1, 1, 1.0, h(5.5), h(5.6))],
                                  [(3, 1, 1, 1.0, h(48), h(48))]])
    # Half-hour offset from UTC, and a zone with daylight saving in summer.
    for zone in ("Asia/Kolkata", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            start_hourly_windows(spark, src, f"{out}-{zone[:4]}", os.path.join(tmp, f"ckpt-{zone[:4]}"),
                                 files_per_batch=1).awaitTermination()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        got = sorted((r.window_start, r.window_end, r.n_ratings)
                     for r in spark.read.parquet(f"{out}-{zone[:4]}").collect())
        assert got == [(h(0), h(1), 1), (h(5), h(6), 1)]
