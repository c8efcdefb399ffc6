"""Reading document-store collection exports (one JSON document per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ZOMBIE_TYPE = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("baseHealth", T.IntegerType()),
    T.StructField("attackStrength", T.IntegerType()),
    T.StructField("specialAbility", T.StringType()),
    T.StructField("curable", T.BooleanType()),
    T.StructField("cureRequirement", T.StructType([T.StructField("resourceType", T.StringType()),
                                                   T.StructField("amount", T.IntegerType())])),
])

ZOMBIE_INSTANCE = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("typeId", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("worldZoneId", T.StringType()),
    T.StructField("spawnPoint", T.StringType()),
    T.StructField("cycleId", T.StringType()),
    T.StructField("health", T.IntegerType()),
    T.StructField("createdAt", T.TimestampType()),
])


def scan_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every document of a collection export, read with a declared nullable schema.

    Missing fields become nulls, and zone-aware ISO timestamps are read as
    instants. Malformed lines become rows of nulls rather than failing the
    read; a check on the key column rejects them downstream.
    """
    return (spark.read.schema(schema).option("mode", "PERMISSIVE")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX").json(path))
