"""Where jobs put intermediate and staged data.

Everything a job writes for its own use goes under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. A job never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"
_made = threading.local()


def made_paths() -> list[str]:
    """Scratch paths that this thread has been given, oldest first."""
    if not hasattr(_made, "paths"):
        _made.paths = []
    return _made.paths


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{_CONF_KEY} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the shared folder for one run of one job."""
    path = f"{shared_root(spark)}/marquee/{purpose}-{uuid.uuid4().hex}"
    made_paths().append(path)
    return path


def keep_latest(spark: SparkSession, since: int) -> None:
    """Delete what was stored at scratch paths given after the first ``since``, all but the latest.

    For jobs of several steps, each of which reads only what the one before it stored.
    """
    paths = made_paths()
    for path in paths[since:-1]:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    del paths[since:-1]


def materialize(df, purpose: str = "result"):
    """Compute ``df`` once into the shared folder and return the stored copy.

    Used for small results that are both written as a report and returned: the
    second use reads the stored rows instead of recomputing them, and the lineage is
    cut, so a lost executor does not send the job back to the sources. Writing a
    Parquet copy costs one job (``DataFrame.checkpoint`` would compute the plan twice:
    once to count it, once to save it).
    """
    return land(df, purpose)


def land(df, purpose: str, compression: str | None = None):
    """Write ``df`` once as Parquet under the shared folder and return the stored copy.
    ``compression`` is a Parquet codec, by default the session's; zstd suits whole texts.

    Jobs that derive several outputs from a text input (CSV, JSON) parse it once this
    way; every later read is a columnar, column-pruned scan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
