"""Parquet tables under one root directory, replaced atomically.

Plain Parquet has no transactions, so a replacement is written to a fresh
version directory and only becomes visible once a row naming it is appended
to a small commit log (``_commits``).  A failed write therefore leaves the
previous version in place and nothing half-written visible.  Appends (the
exception log) go straight into the table's ``data`` directory; each append
is one Spark job whose output commits as a whole.

The root must be a folder every executor can reach (the cluster's shared
checkpoint folder, an object store prefix, HDFS).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

COMMIT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("version", StringType(), False),
        StructField("path", StringType(), False),
        StructField("committed_at", TimestampType(), False),
    ]
)


class TableMissing(LookupError):
    pass


def _new_version() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def _is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written yet, and not for another reason."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Current version path per table, read from the commit log once and
        # then kept up to date by this (single) writer's own commits.
        self._current: dict[str, str] | None = None
        self._appended: set[str] = set()

    # -- commit log -------------------------------------------------------
    @property
    def _commit_path(self) -> str:
        return f"{self.root}/_commits"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commit_path)
        except AnalysisException as error:
            if not _is_missing(error):
                raise
            return None

    def _record_commit(self, name: str, version: str, path: str) -> None:
        row = [(name, version, path, datetime.now(timezone.utc))]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._commit_path)
        self._versions()[name] = path

    def _versions(self) -> dict[str, str]:
        """Latest committed path per table: one small read of the commit log
        (one row per commit) the first time it is needed."""
        if self._current is None:
            commits = self._commits()
            self._current = {}
            if commits is not None:
                latest = commits.groupBy("table_name").agg(F.max(F.struct("version", "path")).alias("v"))
                self._current = {r.table_name: r.v.path for r in latest.collect()}
        return self._current

    def current_path(self, name: str) -> str | None:
        return self._versions().get(name)

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None or self._has_appends(name)

    # -- writes ----------------------------------------------------------
    def replace(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it read back.

        With ``partition_by``, rows are range-partitioned on the partition
        and sort columns together, so one partition value (a month, say) is
        spread over as many tasks as its size needs while each task writes
        a contiguous key range; within files rows are sorted by
        ``sort_within`` for row-group skipping on those columns.
        """
        version = _new_version()
        path = f"{self.root}/{name}/v={version}"
        writer_df = df
        if partition_by:
            writer_df = writer_df.repartitionByRange(*partition_by, *sort_within)
        if partition_by or sort_within:
            writer_df = writer_df.sortWithinPartitions(*partition_by, *sort_within)
        writer = writer_df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._record_commit(name, version, path)
        return self.read(name)

    @contextmanager
    def intermediate(self, df: DataFrame) -> Iterator[DataFrame]:
        """``df`` written once, for steps that read it several times; the files go when they are done.

        Each step reads only the columns it needs, and no memory is taken from sorts and joins as by a cached table."""
        path = f"{self.root}/_intermediate/{_new_version()}"
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        try:
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(f"{self.root}/{name}/data")
        self._appended.add(name)

    def _has_appends(self, name: str) -> bool:
        if name in self._appended:
            return True
        try:
            self.spark.read.parquet(f"{self.root}/{name}/data").schema
        except AnalysisException as error:
            if not _is_missing(error):
                raise
            return False
        self._appended.add(name)
        return True

    # -- reads -----------------------------------------------------------
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            if self._has_appends(name):
                reader = self.spark.read
                if schema is not None:
                    reader = reader.schema(schema)
                return reader.parquet(f"{self.root}/{name}/data")
            if schema is not None:
                return self.spark.createDataFrame([], schema)
            raise TableMissing(name)
        return self.spark.read.parquet(path)

    def read_appended(self, name: str, schema: StructType) -> DataFrame:
        if self._has_appends(name):
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/data")
        return self.spark.createDataFrame([], schema)


PART_COMMIT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("part", StringType(), False),
        StructField("version", StringType(), False),
        StructField("path", StringType(), True),
        StructField("committed_at", TimestampType(), False),
    ]
)

PART_FOLDER = "_part"


class PartitionedTable:
    """A table kept as independently versioned parts (one per month, say).

    Replacing some parts writes only those parts, as a new version, and
    commits them with one small record listing each replaced part and its
    folder (no folder for a part that became empty); the other parts keep
    their folders.  A reader resolves each part's latest folder when it is
    created, so a DataFrame keeps reading the version it started with even
    after later commits.  The part column stays in the data files, so the
    parts can be read directly as a list of folders.
    """

    def __init__(self, warehouse: Warehouse, name: str, part_column: str, schema: StructType):
        self.warehouse = warehouse
        self.name = name
        self.part_column = part_column
        self.schema = schema
        self._paths: dict[str, str | None] | None = None

    @property
    def _log(self) -> str:
        return f"{self.warehouse.root}/_part_commits"

    def _commits(self) -> DataFrame | None:
        try:
            log = self.warehouse.spark.read.schema(PART_COMMIT_SCHEMA).parquet(self._log)
        except AnalysisException as error:
            if not _is_missing(error):
                raise
            return None
        return log.where(F.col("table_name") == self.name)

    def part_paths(self) -> dict[str, str | None]:
        """Latest folder of every part ever written (None when empty)."""
        if self._paths is None:
            commits = self._commits()
            self._paths = {} if commits is None else self._latest(commits)
        return self._paths

    @staticmethod
    def _latest(commits: DataFrame) -> dict[str, str | None]:
        latest = commits.groupBy("part").agg(F.max(F.struct("version", "path")).alias("v"))
        return {r.part: r.v.path for r in latest.collect()}

    def version(self) -> str:
        """The latest committed version; empty before the first."""
        commits = self._commits()
        return (commits.agg(F.max("version")).first()[0] or "") if commits is not None else ""

    def restore(self, version: str) -> None:
        """Make the table what it was at ``version``, as a new commit; no data is written."""
        now = self.part_paths()
        commits = self._commits()
        then = {} if commits is None else self._latest(commits.where(F.col("version") <= version))
        changed = {part: then.get(part) for part, path in now.items() if path != then.get(part)}
        if changed:
            self._commit(_new_version(), changed)

    def _commit(self, version: str, paths: dict[str, str | None]) -> None:
        now = datetime.now(timezone.utc)
        rows = [(self.name, part, version, path, now) for part, path in sorted(paths.items())]
        log = self.warehouse.spark.createDataFrame(rows, PART_COMMIT_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(self._log)
        self.part_paths().update(paths)

    def parts(self) -> list[str]:
        return sorted(p for p, path in self.part_paths().items() if path)

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """The table, or only the given parts (their folders alone are read)."""
        wanted = self.part_paths() if parts is None else {p: self.part_paths().get(p) for p in parts}
        folders = sorted(path for path in wanted.values() if path)
        if not folders:
            # limit(0) tells Spark that there are no rows, so joins with them move none
            return self.warehouse.spark.createDataFrame([], self.schema).limit(0)
        return self.warehouse.spark.read.schema(self.schema).parquet(*folders)

    def replace_parts(self, df: DataFrame, parts: Sequence[str], sort_within: Sequence[str] = (), shuffle: bool = True) -> None:
        """Make ``df`` the whole content of ``parts``: every row of ``df``
        must fall in one of them, and a listed part without rows becomes
        empty.  Rows are range-partitioned on the part and sort columns, so a
        large part is written by many tasks.  Without ``shuffle``, each task
        writes its rows as they are dealt, one sorted file per part: for rows
        that are read from few large files."""
        spark = self.warehouse.spark
        version = _new_version()
        folder = f"{self.warehouse.root}/{self.name}/v={version}"
        part_text = F.col(self.part_column).cast("string")
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn(PART_FOLDER, part_text)
        if shuffle:
            out = out.repartitionByRange(PART_FOLDER, *sort_within)
        out = out.sortWithinPartitions(PART_FOLDER, *sort_within)
        out.write.mode("errorifexists").partitionBy(PART_FOLDER).option("compression", "zstd").parquet(folder)
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(folder)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        written = {s.getPath().getName().split("=", 1)[1] for s in fs.listStatus(root) if s.getPath().getName().startswith(f"{PART_FOLDER}=")}
        self._commit(version, {p: f"{folder}/{PART_FOLDER}={p}" if p in written else None for p in {*parts, *written}})
