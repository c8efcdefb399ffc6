"""Whole-warehouse refresh with per-table isolation, and the run audit.

A refresh builds each table, checks it and upserts it. Tables load side by
side, each in its own thread and scheduler pool and with its own error
handler, so a failing source, a rejected table or a slow one is recorded and
neither stops nor delays the others. The audit table ``etl_runs`` gets a 'running' row when a run
starts and the final 'ok' or 'partial' row when it ends, with the rows
submitted per table (after any explosion, not rows changed) and the errors.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outpost.operators.merge import upsert
from outpost.operators.validate import check_and_count, check_summary
from outpost.plans import warehouse as W
from outpost.session import scratch_path
from outpost.sources.store import TableStore

REFRESH_TABLES = ["dim_player", "fact_game_session", "fact_player_action", "dim_exam", "fact_exam_attempt",
                  "fact_resource_transaction"]

#: Tables that load at the same time.
AT_ONCE = 8

ERROR = T.StructType([T.StructField("source", T.StringType()), T.StructField("table", T.StringType()),
                      T.StructField("error", T.StringType())])
ETL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.MapType(T.StringType(), T.LongType())),
    T.StructField("errors", T.ArrayType(ERROR)),
])

# The extract each table is read from, as recorded in the audit's errors.
SOURCE_OF = {"dim_player": "players", "fact_game_session": "game_sessions", "fact_player_action": "player_actions",
             "dim_exam": "exams", "fact_exam_attempt": "attempts", "fact_resource_transaction": "resource_transactions"}


def _audit_row(spark: SparkSession, run_id: int, started: _dt.datetime, finished: _dt.datetime | None,
               status: str, rows: dict[str, int], errors: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame([(run_id, started, finished, status, rows, errors)], ETL_RUNS)


def run_audit(store: TableStore, row: DataFrame) -> None:
    """Upsert one audit row (a single row, keyed by run id) into ``etl_runs``."""
    upsert(store, "etl_runs", row, ["run_id"], known_rows=1, keys_unique=True)


def next_run_id(store: TableStore) -> int:
    runs = store.read("etl_runs")
    if runs is None:
        return 1
    top = runs.agg(F.max("run_id")).first()[0]
    return (top or 0) + 1


def load_checked(store: TableStore, table: str, build: Callable[[], DataFrame], started: _dt.datetime) -> int:
    """Build, check and upsert one table; return the number of rows, or raise if a row breaks the table's rules."""
    store.spark.sparkContext.setLocalProperty("spark.scheduler.pool", table)
    spec = W.SPECS[table]
    # The check, the search for touched partitions and the write all read the built rows, each only the columns that it needs.
    build().write.parquet(stored := scratch_path(store.spark, "built"))
    rows = store.spark.read.parquet(stored)
    problems, n = check_and_count(rows, spec)
    if problems:
        raise W.RejectedTable("; ".join(problems))
    upsert(store, table, W.with_partition(rows, spec), list(spec.keys), loaded_at=started,
           partition_by=list(spec.partition_by) or None, known_rows=n, keys_unique=True)
    return n


def refresh_warehouse(spark: SparkSession, root: str, warehouse: str, tables: list[str] | None = None,
                      now=None, others: dict[str, Callable[[], DataFrame]] | None = None) -> DataFrame:
    """Run one refresh of ``tables`` from the extracts under ``root``; return ``etl_runs``.

    ``others`` adds tables whose sources aren't extracts: for each, a function that returns its built rows.
    """
    clock = now or (lambda: _dt.datetime.now(_dt.timezone.utc))
    store = TableStore(spark, warehouse)
    run_id = next_run_id(store)
    started = clock()
    run_audit(store, _audit_row(spark, run_id, started, None, "running", {}, []))
    builds = {table: lambda table=table: W.BUILDERS[table](W.read_sources(spark, root, table)) for table in tables or REFRESH_TABLES} | (others or {})
    rows_loaded: dict[str, int] = {}
    errors: list[tuple[str, str, str]] = []
    with ThreadPoolExecutor(AT_ONCE) as pool:
        loads = {table: pool.submit(inheritable_thread_target(spark)(load_checked), store, table, build, started) for table, build in builds.items()}
    for table, load in loads.items():
        if (problem := load.exception()) is None:
            rows_loaded[table] = load.result()
        else:
            errors.append((SOURCE_OF.get(table, table), table, f"{type(problem).__name__}: {problem}"))
    status = "ok" if not errors else "partial"
    run_audit(store, _audit_row(spark, run_id, started, clock(), status, rows_loaded, errors))
    return store.read("etl_runs")


def validate_source_tables(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Rule checks of every table build: one row per (table, rule) with the violations found.

    ``rejected`` is true for every rule of a table that has at least one
    violation, since one bad row rejects the whole table for the run.
    """
    parts = []
    for table in tables or REFRESH_TABLES:
        rows = W.BUILDERS[table](W.read_sources(spark, root, table))
        parts.append(check_summary(rows, W.SPECS[table]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    bad = out.groupBy("table_name").agg((F.sum("violations") > 0).alias("rejected"))
    return out.join(F.broadcast(bad), "table_name", "inner").select(
        "table_name", "rule", F.col("violations").cast("bigint"), "rejected")


def latest_runs(etl_runs: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest runs (a top-n report) with status, rows per table and errors."""
    return etl_runs.orderBy(F.col("run_id").desc()).limit(n)


# ------------------------------------------------------------------ jobs over a folder of extracts

def refresh_warehouse_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    """One refresh into a fresh warehouse under the checkpoint root; returns the audit table."""
    return refresh_warehouse(spark, root, scratch_path(spark, "warehouse"))


def record_run_audit_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Two refreshes into one warehouse (the second upserts the same keys); returns both audit rows."""
    warehouse = scratch_path(spark, "warehouse")
    refresh_warehouse(spark, root, warehouse)
    return refresh_warehouse(spark, root, warehouse)


def latest_runs_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Four refreshes into one warehouse, then the three newest runs."""
    warehouse = scratch_path(spark, "warehouse")
    for _ in range(3):
        refresh_warehouse(spark, root, warehouse, tables=["dim_player", "dim_exam"])
    return latest_runs(refresh_warehouse(spark, root, warehouse, tables=["dim_player", "dim_exam"]))


def validate_source_tables_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    return validate_source_tables(spark, root)
