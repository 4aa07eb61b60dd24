"""An append-only Parquet table whose appends commit atomically.

Each append is written to a staging folder whose name starts with ``_`` (readers skip
it) and is then published by one directory rename to ``commit=<number>``. A run that stops
before the rename leaves the table as it was; after the rename the whole append is
visible. Numbers have no gaps, and a number is taken once: of two writers that publish after
the same commit, one fails, and can look at the table again before it writes. A file in the
commit's folder names its id, so that a repeated append is recognised.

Inside a commit, rows may be partitioned by derived columns (``partition_by``), so that
readers which filter on them list and read only the matching folders.

Renames go through Hadoop's FileSystem API on the driver, which is atomic on HDFS and
local file systems. Object stores without atomic rename need a table format with a
transaction log instead.
"""

from __future__ import annotations

import uuid

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_COMMIT = "commit"


class CommitConflict(Exception):
    """Another writer has published the commit that was to come next."""


class AppendOnlyTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Mapping[str, Column] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = dict(partition_by or {})

    # -- file system helpers ------------------------------------------------
    def _fs_path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        hp = jvm.org.apache.hadoop.fs.Path(p)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hp.getFileSystem(conf), hp

    def _exists(self, p: str) -> bool:
        fs, hp = self._fs_path(p)
        return bool(fs.exists(hp))

    def version(self) -> int:
        """Number of the latest commit, 0 before the first."""
        if not self._exists(self.path):
            return 0
        fs, hp = self._fs_path(self.path)
        names = [st.getPath().getName() for st in fs.listStatus(hp)]
        return max((int(n.partition("=")[2]) for n in names if n.startswith(f"{_COMMIT}=")), default=0)

    def commit_path(self, number: int) -> str:
        return f"{self.path}/{_COMMIT}={number:012d}"

    def _find(self, commit_id: str) -> str | None:
        """Folder of the commit with this id."""
        fs, hp = self._fs_path(f"{self.path}/{_COMMIT}=*/_id.{commit_id}")
        found = fs.globStatus(hp) or []
        return found[0].getPath().getParent().toString() if len(found) else None

    def has_commit(self, commit_id: str) -> bool:
        return self._find(commit_id) is not None

    # -- reading ------------------------------------------------------------
    def read(self) -> DataFrame:
        """The committed rows; empty when nothing was committed yet."""
        return self.read_partitioned().select(*self.schema.names)

    def read_partitioned(self) -> DataFrame:
        """The committed rows with the partition columns, for filters that prune folders."""
        if not self.version():
            empty = self.spark.createDataFrame([], self.schema)
            return empty.withColumns(self.partition_by) if self.partition_by else empty
        df = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(
            f"{self.path}/{_COMMIT}=*")
        # Commits that inserted no rows have no partition folders to discover.
        missing = {c: e for c, e in self.partition_by.items() if c not in df.columns}
        if missing:
            df = df.withColumns(missing)
        return df.select(*self.schema.names, *self.partition_by)

    def read_commit(self, commit_id: str) -> DataFrame:
        path = self._find(commit_id)
        return self.spark.read.schema(self.schema).option("basePath", path).parquet(path).select(*self.schema.names)

    # -- writing ------------------------------------------------------------
    def append(self, rows: DataFrame, commit_id: str | None = None, after: int | None = None) -> str:
        """Write ``rows`` and publish them in one rename. Returns the commit id.

        If ``commit_id`` is already published, nothing is written: retrying a commit
        is safe. Rows that depend on what the table holds name the version they were
        computed from in ``after``; if another commit has followed it, nothing is published
        and ``CommitConflict`` is raised.
        """
        commit_id = commit_id or uuid.uuid4().hex
        if self.has_commit(commit_id):
            return commit_id
        staging = f"{self.path}/_staging/{commit_id}-{uuid.uuid4().hex}"
        out = rows.select(*self.schema.names)
        if self.partition_by:
            # One task per folder, or several for a large one: files follow the data's size.
            out = out.withColumns(self.partition_by).hint("rebalance", *self.partition_by)
        writer = out.write.partitionBy(*self.partition_by)
        writer.mode("errorifexists").parquet(staging)
        fs, mark = self._fs_path(f"{staging}/_id.{commit_id}")
        fs.create(mark, False).close()
        while not self._publish(staging, self.commit_path((self.version() if after is None else after) + 1)):
            if after is not None:
                fs.delete(mark.getParent(), True)
                raise CommitConflict(f"version {after + 1} of {self.path} exists already")
        return commit_id

    def _publish(self, staging: str, final: str) -> bool:
        """Rename, or return False when ``final`` exists. (The plain file-system rename would
        move the folder into the existing one.)"""
        context = self.spark.sparkContext
        kind = getattr(context._jvm, "org.apache.hadoop.fs.Options$Rename")
        plain = context._gateway.new_array(kind, 1)
        plain[0] = kind.NONE
        _, src = self._fs_path(staging)
        fs, dst = self._fs_path(final)
        files = context._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), context._jsc.hadoopConfiguration())
        try:
            files.rename(fs.makeQualified(src), fs.makeQualified(dst), plain)
        except Py4JJavaError:
            if self._exists(final):
                return False
            raise
        return True
