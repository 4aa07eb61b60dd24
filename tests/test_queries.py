"""Each query against the SQL statement of its result over the sf0.01 tables, as an order-free bag."""

import pytest

from helpers import bag, duck_over
from marquee.plans import catalog, docs, manifest, ratings

CASES = [
    (catalog.record_count, catalog.RECORD_COUNT_SQL),
    (catalog.releases_2012, catalog.RELEASES_2012_SQL),
    (catalog.profitable_movies, catalog.PROFITABLE_SQL),
    (catalog.digit_titles, catalog.DIGIT_TITLES_SQL),
    (catalog.profitable_title_join, catalog.TITLE_JOIN_SQL),
    (catalog.profitable_join_recast, catalog.JOIN_RECAST_SQL),
    (catalog.numeric_correlations, catalog.NUMERIC_CORRELATIONS_SQL),
    (catalog.null_counts, catalog.NULL_COUNTS_SQL),
    (catalog.text_summary, catalog.TEXT_SUMMARY_SQL),
    (catalog.profitability_report, catalog.REPORT_SUMMARY_SQL),
    (catalog.unparseable, catalog.UNPARSEABLE_SQL),
    (catalog.repeated_records, catalog.REPEATED_RECORDS_SQL),
    (catalog.profitable_share, catalog.PROFITABLE_SHARE_SQL),
    (catalog.sample_records, catalog.SAMPLE_RECORDS_SQL),
    (catalog.csv_round_trip, catalog.CSV_ROUND_TRIP_SQL),
    (catalog.titles_text, catalog.TITLES_TEXT_SQL),
    (catalog.lenient_catalog, catalog.LENIENT_CAST_SQL),
    (catalog.complete_records, catalog.COMPLETE_RECORDS_SQL),
    (catalog.language_values, catalog.LANGUAGE_VALUES_SQL),
    (docs.lookups_report, docs.LOOKUPS_SUMMARY_SQL),
    (docs.docs_title_matches, docs.TITLE_MATCHES_SQL),
    (docs.extract_length_stats, docs.EXTRACT_LENGTH_STATS_SQL),
    (docs.horror_2011_export, docs.HORROR_2011_SQL),
    (docs.longest_extract_title, docs.LONGEST_TITLE_SQL),
    (docs.extract_lengths, docs.EXTRACT_LENGTHS_SQL),
    (docs.longest_extracts, docs.LONGEST_EXTRACTS_SQL),
    (docs.genre_values, docs.GENRE_VALUES_SQL),
    (docs.docs_null_counts, docs.DOCS_NULL_COUNTS_SQL),
    (manifest.complete_share, manifest.COMPLETE_SHARE_SQL),
    (manifest.keyed_split_sides, manifest.SPLIT_SIDES_SQL),
    (manifest.feature_vectors, manifest.FEATURE_VECTORS_SQL),
    (manifest.feature_vectors_skip_invalid, manifest.FEATURES_SKIP_INVALID_SQL),
    (manifest.row_count, manifest.ROW_COUNT_SQL),
    (manifest.first_rows, manifest.FIRST_ROWS_SQL),
    (manifest.float_cast, manifest.FLOAT_CAST_SQL),
    (manifest.summary, manifest.SUMMARY_SQL),
    (manifest.null_counts, manifest.NULL_COUNTS_SQL),
    (manifest.missing_embarked, manifest.MISSING_EMBARKED_SQL),
    (manifest.missing_age, manifest.MISSING_AGE_SQL),
    (manifest.embarked_values, manifest.EMBARKED_VALUES_SQL),
    (manifest.age_values, manifest.AGE_VALUES_SQL),
    (manifest.profile_and_clean, manifest.CLEAN_ROWS_SQL),
    (manifest.manifest_correlations, manifest.MANIFEST_CORRELATIONS_SQL),
    (manifest.clean_single_file, manifest.CLEAN_ROWS_SQL),
    (manifest.null_report, manifest.NULL_REPORT_SQL),
    (ratings.rating_vote_correlation, ratings.VOTE_CORRELATION_SQL),
    (ratings.profitable_film_ratings, ratings.PROFITABLE_FILM_RATINGS_SQL),
    (ratings.film_summary, ratings.FILM_SUMMARY_SQL),
    (ratings.uniform_draws, ratings.UNIFORM_DRAWS_SQL),
    (ratings.mapped_ids, ratings.MAPPED_IDS_SQL),
    (ratings.filtered_by_predicate, ratings.FILTERED_BY_PREDICATE_SQL),
    (ratings.ratings_with_films, ratings.RATINGS_WITH_FILMS_SQL),
    (ratings.orphans, ratings.ORPHANS_SQL),
    (ratings.numeric_summary, ratings.NUMERIC_SUMMARY_SQL),
    (ratings.null_counts, ratings.NULL_COUNTS_SQL),
    (ratings.missing_rating, ratings.MISSING_RATING_SQL),
    (ratings.most_rated, ratings.MOST_RATED_SQL),
    (ratings.late, ratings.LATE_SQL),
    (ratings.film_stats, ratings.FILM_STATS_SQL),
    (ratings.user_activity, ratings.USER_ACTIVITY_SQL),
    (ratings.monthly_counts, ratings.MONTHLY_COUNTS_SQL),
    (manifest.survival_by_group, manifest.SURVIVAL_BY_GROUP_SQL),
    (catalog.genre_profitability, catalog.GENRE_PROFITABILITY_SQL),
    (catalog.releases_by_year, catalog.RELEASES_BY_YEAR_SQL),
    (ratings.genre_ratings, ratings.GENRE_RATINGS_SQL),
    (catalog.misparsed_records, catalog.MISPARSED_RECORDS_SQL),
    (ratings.parity_ids, ratings.MAPPED_IDS_SQL),
    (ratings.off_scale, ratings.OFF_SCALE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in CASES])
def test_query_matches_its_sql(spark, duck, sf001, query, sql):
    df = query(spark, sf001)
    got = df.collect()
    rel = duck.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert bag(got) == bag(rel.fetchall())


@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in CASES])
def test_query_matches_its_sql_on_odd_rows(spark, odd_folder, query, sql):
    df = query(spark, odd_folder)
    rel = duck_over(odd_folder).sql(sql)
    assert bag(df.collect()) == bag(rel.fetchall())


def test_distinct_users_within_five_percent(spark, duck, sf001):
    approx = ratings.distinct_users_approx(spark, sf001).first().approx_users
    exact = duck.sql("SELECT count(DISTINCT user_id) FROM ratings").fetchall()[0][0]
    assert abs(approx - exact) <= 0.05 * exact


def test_catalog_sample_share(spark, duck, sf001):
    kept = catalog.sample_records(spark, sf001, 0.1, 42)
    ids = {r.movie_id for r in kept.select("movie_id").collect()}
    d = duck.sql("SELECT count(DISTINCT movie_id) FROM movie_records").fetchall()[0][0]
    assert abs(len(ids) / d - 0.1) <= 3 * (0.09 / d) ** 0.5
    again = {r.movie_id for r in catalog.sample_records(spark, sf001, 0.1, 42).select("movie_id").collect()}
    assert ids == again
