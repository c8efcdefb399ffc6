"""Hourly history of metric series, kept after the raw samples have expired.

Each stored row sums up one hour of a series on its own: its first and last sample and the growth between them. The growth from one
hour into the next follows from the last value of the one and the first of the other, so hours can be written in any order,
and late samples only change the hour that they belong to.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outpost.functions.columns import date_key
from outpost.operators.merge import upsert
from outpost.session import scratch_path
from outpost.sources.store import TableStore
from outpost.sources.tables import read_table

TABLE = "metric_hours"
SERIES = ["metric", "job", "instance", "labels"]


def _grown(value: str, before: str) -> Column:
    """Growth of a counter since the value before; a lower value means that it began again from zero."""
    return F.when(F.col(value) >= F.col(before), F.col(value) - F.col(before)).when(F.col(before).isNotNull(), F.col(value)).otherwise(0.0)


def hour_segments(samples: DataFrame) -> DataFrame:
    """One row for each series and UTC hour with finite samples. Copies of a sample count once."""
    finite = samples.where(~F.isnan("value") & (F.abs("value") < float("inf"))).select(*SERIES, "ts", "value").withColumn("hour", F.date_trunc("hour", "ts"))
    in_order = Window.partitionBy(*SERIES, "hour").orderBy("ts", "value")
    steps = finite.withColumns({"ts_before": F.lag("ts").over(in_order), "value_before": F.lag("value").over(in_order)}) \
        .where(F.col("ts_before").isNull() | (F.col("ts_before") < F.col("ts")))
    return steps.groupBy(*SERIES, "hour").agg(
        F.count("*").alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min_by("value", "ts").alias("first_value"), F.max_by("value", "ts").alias("last_value"), F.sum(_grown("value", "value_before")).alias("growth_within"))


def record_hours(store: TableStore, samples: DataFrame, complete_from: _dt.datetime | None = None) -> None:
    """Write the hours of ``samples`` to the history, in place of what it has of them.

    ``samples`` must hold all samples of an hour. Where older ones have expired, ``complete_from`` says from when on none is
    missing; hours that began before it stay as they were recorded.
    """
    if complete_from is not None:
        samples = samples.where(F.date_trunc("hour", "ts") >= F.lit(complete_from))
    segments = hour_segments(samples).withColumn("day", date_key("hour"))
    upsert(store, TABLE, segments, [*SERIES, "hour"], partition_by=["day"], keys_unique=True, partition_follows_key=True)


def metric_history(segments: DataFrame) -> DataFrame:
    """Samples, extremes, last value and growth of each series and hour; growth is null for metrics that aren't counters."""
    linked = segments.withColumn("value_before", F.lag("last_value").over(Window.partitionBy(*SERIES).orderBy("hour")))
    counter = F.col("metric").endswith("_total") | F.col("metric").endswith("_bucket")
    return linked.select(*SERIES, "hour", "samples", "min_value", "max_value", "last_value",
                         F.when(counter, F.col("growth_within") + _grown("first_value", "value_before")).alias("growth"))


METRIC_HISTORY_SQL = """
WITH s AS (
  SELECT metric, job, instance, labels, ts, min(value) AS value FROM samples WHERE isfinite(value) GROUP BY ALL
), d AS (
  SELECT *, lag(value) OVER (PARTITION BY metric, job, instance, labels ORDER BY ts) AS before FROM s
)
SELECT metric, job, instance, labels, date_trunc('hour', ts) AS hour, count(*) AS samples, min(value) AS min_value, max(value) AS max_value,
       arg_max(value, ts) AS last_value,
       CASE WHEN metric LIKE '%\\_total' ESCAPE '\\' OR metric LIKE '%\\_bucket' ESCAPE '\\'
            THEN sum(CASE WHEN before IS NULL THEN 0 WHEN value < before THEN value ELSE value - before END) END AS growth
FROM d GROUP BY 1, 2, 3, 4, 5
"""


def metric_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Record the hours of the ``samples`` under ``root`` in a new history table and return the history."""
    store = TableStore(spark, scratch_path(spark, "metric-history"))
    samples = read_table(spark, root, "samples")
    record_hours(store, samples)
    stored = store.read(TABLE)
    return metric_history(hour_segments(samples) if stored is None else stored)
