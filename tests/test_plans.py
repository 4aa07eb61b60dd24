"""Physical-plan checks: pushdown, pruning, single scans, top-k, no Python on hot paths."""

from marquee.operators.filters import filter_contains
from marquee.plans import catalog, docs, manifest, ratings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_profile_reads_the_table_once(spark, sf001):
    p = plan(catalog.null_profile(catalog.catalog(spark, sf001)))
    assert p.count("FileScan") == 1 or p.count("Scan parquet") == 1


def test_substring_filter_reaches_the_scan(spark, sf001):
    df = filter_contains(catalog.catalog(spark, sf001), "release_date", "2012")
    assert "StringContains(release_date,2012)" in plan(df)


def test_equality_filters_reach_the_scan_and_columns_are_pruned(spark, sf001):
    p = plan(docs.horror_2011(docs.docs(spark, sf001)))
    assert "EqualTo(year,2011)" in p and "EqualTo(genre,Horror)" in p
    lengths = plan(docs.extract_lengths(spark, sf001))
    assert "ReadSchema: struct<title:string,year:bigint,extract:string>" in lengths


def test_top_k_is_planned_without_a_global_sort(spark, sf001):
    p = plan(docs.longest_extracts(spark, sf001))
    assert "TakeOrderedAndProject" in p


def test_python_runs_only_for_caller_functions(spark, sf001):
    assert "ArrowEvalPython" in plan(ratings.mapped_ids(spark, sf001))
    assert "ArrowEvalPython" in plan(ratings.filtered_by_predicate(spark, sf001))
    for df in (ratings.late(spark, sf001), catalog.lenient_catalog(spark, sf001),
               manifest.keyed_split_sides(spark, sf001), ratings.uniform_draws(spark, sf001)):
        p = plan(df)
        assert "EvalPython" not in p


def test_vote_correlation_joins_per_film_sums_not_rows(spark, sf001):
    df = ratings.rating_vote_correlation(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    # Both inputs of the join are aggregates: one row per film on each side.
    assert optimized.count("Aggregate") >= 3 and join_at < optimized.rindex("Aggregate")


def test_earliest_delivery_uses_hash_aggregation(spark, sf001):
    p = plan(ratings.one_per_event(ratings.ratings(spark, sf001)))
    assert "HashAggregate" in p and "SortAggregate" not in p
