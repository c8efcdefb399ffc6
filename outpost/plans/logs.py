"""Log analytics over container stdout lines ``(ts, service, container, line)``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outpost.operators.series import whole_match

# Levels the warning-and-error panel matches, exactly and case-sensitively.
PANEL_LEVELS = ("WARNING", "ERROR", "Warning", "Error")


def container_name(container: str = "container") -> F.Column:
    """The container name without one leading '/'."""
    return F.regexp_replace(F.col(container), "^/", "")


def label_logs(logs: DataFrame) -> DataFrame:
    """Every line with its service and its container name less the leading '/'."""
    return logs.select("ts", "service", container_name().alias("container"), "line")


def select_logs(logs: DataFrame, service_regex: str = "gateway|ledger") -> DataFrame:
    """Lines of services whose whole name matches ``service_regex``, newest first."""
    picked = logs.where(whole_match(F.col("service"), service_regex))
    return label_logs(picked).orderBy(F.col("ts").desc())


def filter_json_logs(logs: DataFrame, levels: tuple[str, ...] = PANEL_LEVELS) -> DataFrame:
    """Lines that parse as a JSON object whose string field ``level`` is one of ``levels``.

    Parsing is strict (``try_parse_json``): broken JSON and plain text never
    match. The comparison is exact, so 'warning' or 'WARN' do not match the
    default panel levels.
    """
    parsed = logs.select("*", F.try_parse_json("line").alias("_v"))
    is_object = F.schema_of_variant(F.col("_v")).startswith("OBJECT")
    level_type = F.schema_of_variant(F.try_variant_get(F.col("_v"), "$.level", "variant"))
    level = F.try_variant_get(F.col("_v"), "$.level", "string")
    matched = parsed.where(is_object & (level_type == F.lit("STRING")) & level.isin(*levels))
    return matched.select("ts", "service", container_name().alias("container"), level.alias("level"), "line")


def tail_logs(logs: DataFrame, since: _dt.datetime, n: int = 100) -> DataFrame:
    """The last ``n`` lines since ``since`` per (service, container), ranked oldest first.

    The first window keeps the newest ``n`` per group and is planned with a
    partial group limit before the shuffle, so no task receives more than
    ``n`` rows per group and partition; the second ranks the kept rows.
    """
    recent = logs.where(F.col("ts") >= F.lit(since))
    newest = Window.partitionBy("service", "container").orderBy(F.col("ts").desc(), F.col("line").desc())
    kept = recent.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= n)
    oldest = Window.partitionBy("service", "container").orderBy("ts", "line")
    return kept.select("service", "container", F.row_number().over(oldest).cast("int").alias("rank"), "ts", "line")


LABEL_LOGS_SQL = """
SELECT ts, service, regexp_replace(container, '^/', '') AS container, line FROM logs
"""
SELECT_LOGS_SQL = """
SELECT ts, service, regexp_replace(container, '^/', '') AS container, line FROM logs
WHERE regexp_full_match(service, 'gateway|ledger') ORDER BY ts DESC
"""
FILTER_JSON_LOGS_SQL = """
SELECT ts, service, regexp_replace(container, '^/', '') AS container,
       json_extract_string(line, '$.level') AS level, line
FROM logs
WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.level') = 'VARCHAR'
  AND json_extract_string(line, '$.level') IN ('WARNING', 'ERROR', 'Warning', 'Error')
"""
TAIL_LOGS_SQL = """
SELECT service, container, CAST(row_number() OVER (PARTITION BY service, container ORDER BY ts, line) AS INTEGER)
       AS rank, ts, line
FROM (SELECT *, row_number() OVER (PARTITION BY service, container ORDER BY ts DESC, line DESC) AS rn
      FROM logs WHERE ts >= TIMESTAMPTZ '2026-11-22 00:00:00+00') WHERE rn <= 100
"""


# ------------------------------------------------------------------ jobs over a folder of extracts

TAIL_SINCE = _dt.datetime(2026, 11, 22, tzinfo=_dt.timezone.utc)


def _logs(spark, root: str) -> DataFrame:
    from outpost.sources.tables import read_table
    return read_table(spark, root, "logs")


def label_logs_from_extracts(spark, root: str) -> DataFrame:
    return label_logs(_logs(spark, root))


def select_logs_from_extracts(spark, root: str) -> DataFrame:
    return select_logs(_logs(spark, root))


def filter_json_logs_from_extracts(spark, root: str) -> DataFrame:
    return filter_json_logs(_logs(spark, root))


def tail_logs_from_extracts(spark, root: str) -> DataFrame:
    return tail_logs(_logs(spark, root), TAIL_SINCE, 100)
