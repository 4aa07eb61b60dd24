from collections import defaultdict

import pytest

from marquee.plans import recommend

COLUMNS = "rating_id long, user_id long, movie_id long, rating double, received_at timestamp"
BIG = 1 << 40


def rows_of(spark, rows):
    df = spark.createDataFrame([(i, u, m, r) for i, (u, m, r) in enumerate(rows)], "rating_id long, user_id long, movie_id long, rating double")
    return df.selectExpr("*", "timestamp'2024-01-01' AS received_at")


def check_lists(df, k):
    """Compare with the estimate of every user and film, sorted."""
    model = recommend.fit(recommend.rated_events(df))
    films, users = [{r[0]: r[1] for r in part.collect()} for part in (model.films, model.users)]
    seen = defaultdict(set)
    for r in df.select("user_id", "movie_id").distinct().collect():
        seen[r.user_id].add(r.movie_id)
    got = defaultdict(list)
    for r in recommend.recommend(df, k).orderBy("user_id", "rank").collect():
        got[r.user_id].append((r["rank"], r.movie_id, r.score))
    for user, effect in users.items():
        best = sorted((-(model.mean + e + effect), film) for film, e in films.items() if film not in seen[user])[:k]
        assert got[user] == [(i, film, -score) for i, (score, film) in enumerate(best, 1)]
    assert set(got) <= set(users)


def test_best_unseen_films_per_user(spark):
    rows = [(1, 10, 5.0), (1, 11, 1.0), (2, 10, 4.0), (2, 12, 2.0), (3, 13, 4.0), (BIG, BIG, 3.0),
            (1, 12, None), (1, 14, None), (4, 10, None)]  # unrated rows hide a film, and give no user
    df = rows_of(spark, rows)
    check_lists(df, 2)
    check_lists(df, 50)
    assert {r.user_id for r in recommend.recommend(df).collect()} == {1, 2, 3, BIG}


def test_whole_table(spark, sf001):
    check_lists(spark.read.parquet(f"{sf001}/ratings.parquet"), 10)


def test_a_repeated_event_counts_once(spark):
    df = rows_of(spark, [(1, 10, 5.0), (2, 11, 1.0)])
    again = df.unionByName(df).unionByName(df.selectExpr("rating_id", "user_id", "movie_id", "9.0D AS rating", "timestamp'2025-01-01' AS received_at"))
    assert sorted(recommend.recommend(df).collect()) == sorted(recommend.recommend(again).collect())


def test_held_out_error_is_no_worse_than_the_means_by_much(spark, sf001):
    row = recommend.rating_estimate_error(spark, sf001).first()
    n = recommend.rated_events(spark.read.parquet(f"{sf001}/ratings.parquet")).count()
    assert row.n_test / n == pytest.approx(0.2, abs=3 * (0.16 / n) ** 0.5)
    assert row.rmse <= row.baseline_rmse * 1.02


def test_no_ratings(spark):
    df = spark.createDataFrame([], COLUMNS)
    assert recommend.recommend(df).count() == recommend.held_out_error(df).count() == 0
