from marquee.session import land, materialize, scratch_path, shared_root


def test_scratch_paths_are_fresh_and_under_the_shared_folder(spark):
    root = shared_root(spark)
    assert root.rstrip("/") == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root + "/marquee/x-")


def test_stored_results_read_back_whole(spark):
    df = spark.createDataFrame([(1, None, "é"), (2, 2.5, None)], "a long, b double, c string")
    for stored in (materialize(df), land(df, "t")):
        assert stored.schema == df.schema
        assert sorted(stored.collect()) == sorted(df.collect())
        # The stored copy no longer depends on the plan that made it.
        assert "LogicalRDD" not in stored._jdf.queryExecution().optimizedPlan().toString()
