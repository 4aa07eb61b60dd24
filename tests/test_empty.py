"""Every query over empty tables: no errors, and the same result as its SQL."""

import os

import pytest

from helpers import TABLES, bag, duck_over
from test_queries import CASES


@pytest.fixture(scope="module")
def empty_folder(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in TABLES:
        spark.read.parquet(f"{sf001}/{t}.parquet").limit(0).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in CASES])
def test_query_on_empty_tables(spark, empty_folder, query, sql):
    got = query(spark, empty_folder).collect()
    assert bag(got) == bag(duck_over(empty_folder).sql(sql).fetchall())


def test_training_job_on_empty_manifest(spark, empty_folder, tmp):
    from marquee.plans import manifest

    res = manifest.run_training_job(spark, f"{empty_folder}/passengers.parquet", tmp, input_format="parquet")
    assert res.count() == 0
