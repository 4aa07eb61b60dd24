from helpers import bag

from marquee.plans import films

CATALOG = "title string, release_date string, movie_id string, genres string"
RECORDS = "title string, year long, genre string, genres array<string>"


def test_merge_films_by_title_and_year(spark):
    cat = spark.createDataFrame([
        (" Alpha ", "2001-05-06", "10", "Drama| comedy |"),
        ("ALPHA", "05/06/2001", "9", None),
        ("alpha", "2001", "10", "DRAMA"),
        ("alpha", "2002", None, ""),
        ("alpha", " 2001", "11", "Drama"),  # a padded date is no date
        (None, "2001", "12", "Drama"),
    ], CATALOG)
    records = spark.createDataFrame([
        ("Alpha", 2001, "Horror", None),
        ("Alpha", 2001, None, ["horror", None, "War"]),
        ("Beta", 1999, None, None),
        ("Beta", None, None, []),
        (None, 1999, "War", None),
    ], RECORDS)
    merged, no_catalog, no_records = films.merge_films(cat, records)
    assert bag(merged.collect()) == bag([
        ("alpha", 2001, ["10", "9"], 2, ["comedy", "drama", "horror", "war"]),
        ("alpha", 2002, [], 0, []),
        ("beta", 1999, [], 1, []),
    ])
    assert {r.movie_id for r in no_catalog.collect()} == {"11", "12"}
    assert no_catalog.columns == cat.columns and no_records.count() == 2


def test_film_master_matches_sql_and_writes_what_it_sets_aside(spark, sf001, duck, tmp):
    got = films.film_master(spark, sf001, f"{tmp}/out")
    assert bag(got.collect()) == bag(duck.sql(films.FILM_MASTER_SQL).fetchall())
    placed = spark.read.parquet(f"{sf001}/movie_docs.parquet").count() - spark.read.parquet(f"{tmp}/out/aside/records").count()
    assert got.agg({"n_docs": "sum"}).first()[0] == placed
