"""Queries whose result SQL cannot state, checked against plain-Python recomputation."""

import hashlib

from marquee.plans import catalog, manifest, ratings


def python_draw(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:13], 16) / 2 ** 52


def test_keyed_sample_matches_python(spark, sf001):
    src = spark.read.parquet(f"{sf001}/movie_records.parquet").collect()
    want = sorted(tuple(r) for r in src if python_draw(42, r.movie_id) < 0.1)
    got = sorted(tuple(r) for r in catalog.sample_records(spark, sf001, 0.1, 42).collect())
    assert got == want


def test_uniform_draws_match_python(spark, sf001):
    got = ratings.uniform_draws(spark, sf001).limit(2000).collect()
    assert all(abs(r.u - python_draw(42, r.rating_id)) < 1e-15 for r in got)


def test_predictions_cover_exactly_the_test_side(spark, sf001):
    sides = {r.passenger_id: r.side for r in manifest.keyed_split_sides(spark, sf001).collect()}
    scored = manifest.forest_predictions(spark, sf001).collect()
    assert {r.passenger_id for r in scored} == {k for k, v in sides.items() if v == "test"}
    assert all(r.prediction in (0.0, 1.0) and 0.0 <= r.probability <= 1.0 for r in scored)
    assert all(r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in scored if r.probability != 0.5)


def test_forest_importances_and_accuracy_on_the_manifest(spark, sf001):
    imp = manifest.forest_importances(spark, sf001).collect()
    assert [r.feature for r in imp] == manifest.FEATURES
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    acc = manifest.survival_accuracy(spark, sf001).first()
    assert acc.accuracy >= acc.majority_rate


def test_native_and_python_parity_agree(spark, sf001):
    native = ratings.parity_ids(spark, sf001).collect()
    python = ratings.mapped_ids(spark, sf001).collect()
    assert sorted(map(tuple, native)) == sorted(map(tuple, python))
