import pytest
from helpers import bag, duck_over

from marquee.plans import rating_history as h

CASES = [(h.film_mean_before_rating, h.MEAN_BEFORE_SQL), (h.user_rating_sessions, h.SESSIONS_SQL), (h.film_rating_quantiles, h.QUANTILES_SQL)]


@pytest.mark.parametrize(("query", "sql"), CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queries_match_sql(spark, data_root, folder, query, sql):
    got = query(spark, f"{data_root}/{folder}")
    assert bag(got.collect()) == bag(duck_over(f"{data_root}/{folder}").sql(sql).fetchall())


def events(spark, rows):
    """Made-up events: (user, film, rating, rated at, received at), times in minutes."""
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "rating_id long, user_id long, movie_id long, rating double, a int, b int")
    at = lambda c: f"timestampadd(MICROSECOND, {c} * 60000000L, timestamp_ntz'2024-01-31 23:00:00')"
    return df.selectExpr("rating_id", "user_id", "movie_id", "rating", f"{at('a')} AS rated_at", f"{at('b')} AS received_at")


def test_a_rating_is_known_from_its_arrival(spark):
    rows = [(1, 1, 4.0, 0, 100), (2, 1, 2.0, 50, 50), (3, 1, None, 100, 100), (4, 1, 5.0, 101, 101), (5, 1, float("nan"), 102, 102), (6, 2, 1.0, 500, 400)]
    got = {r.user_id: (r.n_known, r.mean_known) for r in h.mean_before(events(spark, rows)).collect()}
    assert got == {1: (0, None), 2: (0, None), 3: (1, 2.0), 4: (2, 3.0), 5: (3, 11 / 3), 6: (0, None)}


def test_a_pause_of_the_gap_keeps_a_session_together(spark):
    rows = [(1, 1, 4.0, 0, 0), (1, 1, None, 30, 30), (1, 2, 2.0, 60, 9000), (1, 3, 3.0, 91, 91), (2, 3, None, 91, 91)]
    df = events(spark, rows)
    assert sorted((r.user_id, r.n_ratings, r.n_films, r.mean_rating) for r in h.sessions(df.union(df)).collect()) == [(1, 1, 1, 3.0), (1, 3, 2, 3.0), (2, 1, 1, None)]

    late = df.where("rating_id < 2").selectExpr("* except (rated_at)", "rated_at + INTERVAL 1 MICROSECOND * rating_id AS rated_at")
    assert h.sessions(late).count() == 2


def test_no_events(spark):
    none = events(spark, [])
    assert h.mean_before(none).count() == h.sessions(none).count() == h.monthly_summary(none).count() == 0
