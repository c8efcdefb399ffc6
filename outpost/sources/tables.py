"""Declared schemas of the service extracts, and readers for Parquet exports.

Each extract is read with its declared schema so that a drifting export fails
loudly rather than changing types silently, and only the requested columns
reach the scan (private columns such as e-mail are never read unless asked).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_AMOUNT = T.StructType([
    T.StructField("resource_type", T.StringType()),
    T.StructField("amount", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "players": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("xp", T.IntegerType()),
        T.StructField("created_on_utc", T.TimestampType()),
        T.StructField("email", T.StringType()),
        T.StructField("password_hash", T.StringType()),
    ]),
    "exams": T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("course_name", T.StringType()),
        T.StructField("course_category", T.StringType()),
        T.StructField("passing_threshold", T.IntegerType()),
        T.StructField("questions", T.StringType()),
    ]),
    "attempts": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("exam_record_id", T.IntegerType()),
        T.StructField("course_category", T.StringType()),
        T.StructField("zombie_encounter_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("answers", T.StringType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("correct_count", T.IntegerType()),
        T.StructField("total_questions", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]),
    "game_sessions": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("max_players", T.IntegerType()),
        T.StructField("cycle_number", T.IntegerType()),
        T.StructField("created_on_utc", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]),
    "session_players": T.StructType([
        T.StructField("session_id", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("joined_at", T.TimestampType()),
    ]),
    "player_actions": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("action_type", T.IntegerType()),
        T.StructField("target_node_id", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("duration_seconds", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("created_on_utc", T.TimestampType()),
    ]),
    "resource_transactions": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("idempotency_key", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("amounts", T.ArrayType(_AMOUNT)),
        T.StructField("compensates", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "samples": T.StructType([
        T.StructField("metric", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("labels", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "logs": T.StructType([
        T.StructField("ts", T.TimestampType()),
        T.StructField("service", T.StringType()),
        T.StructField("container", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "envelopes": T.StructType([
        T.StructField("message_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "calls": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("caller", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("latency_ms", T.DoubleType()),
    ]),
    "heartbeats": T.StructType([
        T.StructField("ts", T.TimestampType()),
        T.StructField("service", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("version", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
    ]),
}

# Columns that never leave the player extract.
PRIVATE_COLUMNS = {"players": ("email", "password_hash")}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read extract ``name`` under ``root`` with its declared schema.

    Tables without a declared schema are read with the schema stored in the
    files. When ``columns`` is given only those columns are selected, so the
    scan's read schema holds nothing else.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if columns is None and name in PRIVATE_COLUMNS:
        columns = [c for c in df.columns if c not in PRIVATE_COLUMNS[name]]
    return df.select(*columns) if columns is not None else df


def public_columns(name: str) -> list[str]:
    """All declared columns of ``name`` except the private ones."""
    hidden = PRIVATE_COLUMNS.get(name, ())
    return [f.name for f in SCHEMAS[name].fields if f.name not in hidden]
