"""Versioned Parquet tables for the warehouse, rewritten one partition at a time.

Plain Parquet has no MERGE, and overwriting a path while reading it destroys
the data. A table therefore keeps all its files under ``<root>/<table>/data``,
partitioned by its partition column (if any) and by ``version``. A load
writes the new content of only the partitions it touches as a new version,
then appends one row to the table's commit log (``<root>/<table>/commits``)
naming the version and the partitions it wrote, which publishes it.

Readers take, for every partition, the newest logged version that wrote it:
the choice is a predicate on partition values only (a literal map from
partition to version), so Spark prunes the stale files when it lists the
table. A load that failed or was interrupted is never logged and stays
invisible; its version number is unique, so it blocks nothing. Each table has
a single writer. Superseded versions stay on disk until that writer removes
those that it wrote itself; older ones are an operator's decision.
"""

from __future__ import annotations

import datetime as _dt
import json
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "version"
GRACE = _dt.timedelta(minutes=10)
_LOG_SCHEMA = "version long, partition_column string, partitions array<string>, committed_at timestamp, schema string"


class TableStore:
    """Warehouse tables under one root folder (local or any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commit logs already read by this store; it appends its own commits to them
        # (each table has a single writer, so nothing else changes them meanwhile).
        self._logs: dict[str, list] = {}
        # Folders that this store has written, by table and partition, and since when they are superseded.
        self._written: dict[str, dict[str | None, str]] = {}
        self._superseded: dict[str, list[tuple[float, str]]] = {}

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def data_dir(self, table: str) -> str:
        return f"{self.table_dir(table)}/data"

    def commits_dir(self, table: str) -> str:
        return f"{self.table_dir(table)}/commits"

    def _log(self, table: str) -> list:
        """Commit-log rows of ``table``, oldest first (one row per published version)."""
        if table not in self._logs:
            try:
                rows = self.spark.read.parquet(self.commits_dir(table)).collect()
            except AnalysisException:
                rows = []
            self._logs[table] = sorted(rows, key=lambda r: r["version"])
        return self._logs[table]

    def versions(self, table: str) -> list[int]:
        """Published version numbers of ``table``, oldest first."""
        return [r["version"] for r in self._log(table)]

    def exists(self, table: str) -> bool:
        return bool(self._log(table))

    def read(self, table: str) -> DataFrame | None:
        """The current content of ``table``, or None when nothing was published."""
        log = self._log(table)
        if not log:
            return None
        try:
            data = self.spark.read.parquet(self.data_dir(table))
        except AnalysisException as problem:
            # A table that never had a row has no files that could tell its columns.
            if problem.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.spark.createDataFrame([], T.StructType.fromJson(json.loads(log[-1]["schema"])))
        column = log[-1]["partition_column"]
        if column is None:
            return data.where(F.col(VERSION) == F.lit(log[-1]["version"])).drop(VERSION)
        current: dict[str, int] = {}
        for row in log:
            for value in row["partitions"] or []:
                current[value] = row["version"]
        if not current:
            return data.where(F.lit(False)).drop(VERSION)
        kind = data.schema[column].dataType
        chosen = F.map_from_arrays(F.array(*[F.lit(v).cast(kind) for v in current]),
                                   F.array(*[F.lit(n) for n in current.values()]))
        # A predicate on partition columns only: Spark prunes superseded files while listing.
        return data.where(F.col(VERSION) == F.try_element_at(chosen, F.col(column))).drop(VERSION)

    def publish(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None, partitions: list | None = None) -> int:
        """Write ``df`` as a new version of ``table`` and return the version number.

        With ``partition_by`` (one column), ``df`` must hold the complete new
        content of the ``partitions`` it replaces (all partitions present in
        ``df`` when not given; a listed partition without rows becomes
        empty); other partitions keep their current version. The rows are
        range-partitioned on (partition, ``cluster_by``) first, so a partition
        gets few files and a large one is still split over several tasks.
        Without ``partition_by`` the whole table is replaced.
        """
        if partition_by and len(partition_by) != 1:
            raise ValueError("one partition column is supported")
        log = self._log(table)
        # Unique and increasing: an attempt that was never logged cannot collide with this one.
        version = max((log[-1]["version"] + 1) if log else 1, time.time_ns() // 1000)
        out = df.withColumn(VERSION, F.lit(version).cast("long"))
        column = partition_by[0] if partition_by else None
        if column:
            if partitions is None:
                partitions = [r[0] for r in df.select(column).distinct().collect()]
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
            out = out.repartitionByRange(n, column, *(cluster_by or []))
            out.write.mode("append").partitionBy(column, VERSION).parquet(self.data_dir(table))
            written = [str(p) for p in partitions if p is not None]
        else:
            out.write.mode("append").partitionBy(VERSION).parquet(self.data_dir(table))
            written = None
        entry = (version, column, written, _dt.datetime.now(_dt.timezone.utc), df.schema.json())
        record = self.spark.createDataFrame([entry], _LOG_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.commits_dir(table))
        self._logs[table] = [*log, record.first()]
        self._note_written(table, column, written, version)
        return version

    def _note_written(self, table: str, column: str | None, partitions: list[str] | None, version: int) -> None:
        current = self._written.setdefault(table, {})
        for value in partitions if column else [None]:
            if value in current:
                self._superseded.setdefault(table, []).append((time.monotonic(), current[value]))
            folder = f"{column}={value}/" if column else ""
            current[value] = f"{self.data_dir(table)}/{folder}{VERSION}={version}"

    def remove_superseded(self, table: str, grace: _dt.timedelta = GRACE) -> int:
        """Delete the files of partitions of ``table`` that this store wrote and has replaced since; return how many folders.

        A version is kept for ``grace`` after its replacement, for readers that have begun on it. Partitions whose
        values have special characters in their folder names stay.
        """
        before = time.monotonic() - grace.total_seconds()
        waiting = self._superseded.get(table, [])
        self._superseded[table] = [x for x in waiting if x[0] > before]
        removed, hadoop = 0, self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for since, folder in waiting:
            if since <= before:
                path = hadoop.Path(folder)
                removed += path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return removed
