"""The stored housing tables, written run by run with an atomic commit marker.

Layout under one root folder (any Hadoop-compatible file system)::

    rooms/run=<id>/        parquet, rows added by one run
    students/run=<id>/
    quarantine/run=<id>/   rejected intake records of that run, with their reason
    load_log/run=<id>/     one outcome row per intake file processed by that run
    _commits/run=<id>/     written last; a run without it is invisible
    _base/                 where the rows stored before the first load live, if elsewhere

Readers see only committed runs, so a run that stops part-way -- after some or all of
its files were written -- leaves nothing visible, and its files are never half stored.
A restart plans the files that no committed run has logged, against the tables as they
stand, which gives exactly the tables and outcomes of one uninterrupted run. Existing
rows are never rewritten or copied: the stored tables a store starts from are read where
they are, and a run only adds its own ``run=<id>`` folders.

The files of a run are sorted by id and carry a Bloom filter of their ids, so a reader that names
the ids it looks for reads only the files, and the pages in them, that may hold one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomreel.sources.tables import ROOMS_SCHEMA, STUDENTS_SCHEMA, table_path

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("entry_no", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("records_read", T.LongType()),
    T.StructField("records_rejected", T.LongType()),
    T.StructField("records_valid", T.LongType()),
    T.StructField("records_inserted", T.LongType()),
])

COMMIT_SCHEMA = T.StructType([T.StructField("committed_at", T.TimestampNTZType())])

#: Parquet settings for tables that are searched by id; a filter is no larger than its ids need.
SEARCHED_BY_ID = {"parquet.bloom.filter.enabled#id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}

BASE_RUN = "base"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _with_run(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("run", T.StringType())])


class HousingStore:
    """Handle on a housing table store rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, table: str, run: str | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if run is None else f"{base}/run={run}"

    def _base_dir(self) -> str | None:
        path = self._path("_base")
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).first()["tables_dir"]

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        cols = [F.col(f.name).cast(f.dataType) for f in schema.fields]
        path = self._path(table)
        if path_exists(self.spark, path):
            runs = self.spark.read.schema(_with_run(schema)).option("basePath", path).parquet(path)
            out = runs.join(self.committed_runs(), "run", "left_semi").select(*cols)
        else:
            out = self.spark.createDataFrame([], schema)
        base = self._base_dir() if table in ("rooms", "students") else None
        if base is not None and path_exists(self.spark, table_path(base, table)):
            out = self.spark.read.parquet(table_path(base, table)).select(*cols).unionByName(out)
        return out

    def committed_runs(self) -> DataFrame:
        path = self._path("_commits")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], "run string")
        return self.spark.read.schema(_with_run(COMMIT_SCHEMA)).option("basePath", path).parquet(path).select(
            "run").distinct()

    def committed(self, run: str) -> bool:
        """Whether the run's marker row is written; a folder alone may be left from a stopped write."""
        return not self.committed_runs().where(F.col("run") == run).isEmpty()

    def exists(self) -> bool:
        return self.committed(BASE_RUN)

    def create(self, base_tables_dir: str | None = None) -> bool:
        """Create the store when absent, starting from the ``rooms`` and ``students`` tables of
        ``base_tables_dir`` (read in place, never copied) or from empty tables, also where that
        folder lacks one; leave an existing store untouched."""
        if self.exists():
            return False
        if base_tables_dir is not None:
            self.spark.createDataFrame([(base_tables_dir,)], "tables_dir string").coalesce(1).write.mode(
                "overwrite").parquet(self._path("_base"))
        self._commit(BASE_RUN)
        return True

    def _commit(self, run: str) -> None:
        marker = self.spark.createDataFrame([(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),)], COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").parquet(self._path("_commits", run))

    def rooms(self) -> DataFrame:
        return self._read("rooms", ROOMS_SCHEMA)

    def students(self) -> DataFrame:
        return self._read("students", STUDENTS_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA)

    def load_log(self) -> DataFrame:
        return self._read("load_log", OUTCOME_SCHEMA)

    def write_run(self, rooms: DataFrame, students: DataFrame, quarantine: DataFrame, outcomes: DataFrame,
                  run: str | None = None) -> str:
        """Write one run's added rows, rejects and file outcomes, then commit it."""
        run = run or f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        for table, df, schema in (("rooms", rooms, ROOMS_SCHEMA), ("students", students, STUDENTS_SCHEMA),
                                  ("quarantine", quarantine, QUARANTINE_SCHEMA),
                                  ("load_log", outcomes, OUTCOME_SCHEMA)):
            rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            by_id = "id" in schema.names
            rows = rows.sortWithinPartitions("id") if by_id else rows
            rows.write.mode("overwrite").options(**SEARCHED_BY_ID if by_id else {}).parquet(self._path(table, run))
        self._commit(run)
        return run
