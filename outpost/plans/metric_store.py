"""The store of metric samples: each sample once, of the last two days only.

Samples lie in partitions of one hour, so a batch rewrites the few hours that it has samples of, and an hour that has
expired goes as a whole. A sample's hour follows from its key, so no other partition can hold a copy of it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outpost.operators.retention import METRIC_RETENTION
from outpost.sources.store import GRACE, TableStore

TABLE = "samples"
HOUR = "hour"
KEY = ["metric", "job", "instance", "labels", "ts"]


def with_hour(samples: DataFrame) -> DataFrame:
    """``samples`` with the partition that they are stored in."""
    return samples.withColumn(HOUR, F.floor(F.unix_seconds("ts") / 3600).cast("int"))


def drop_expired(store: TableStore, oldest: _dt.datetime, grace: _dt.timedelta = GRACE) -> None:
    """Remove stored samples up to ``oldest``: whole hours are dropped, only the hour that ``oldest`` is in is written again."""
    stored = store.read(TABLE)
    limit = int(oldest.timestamp() // 3600)
    hours = [r[0] for r in stored.where(F.col(HOUR) <= limit).select(HOUR).distinct().collect()]
    if hours:
        kept = stored.where((F.col(HOUR) == limit) & (F.col("ts") > F.lit(oldest)))
        store.publish(TABLE, kept, [HOUR], cluster_by=["metric", "job", "instance"], partitions=hours)
    store.remove_superseded(TABLE, grace)


class MetricStore:
    """Samples in a table of ``root``, written by one process at a time."""

    def __init__(self, spark: SparkSession, root: str, retention: _dt.timedelta = METRIC_RETENTION, grace: _dt.timedelta = GRACE):
        self.store, self.retention, self.grace = TableStore(spark, root), retention, grace
        self._hours: set[int] | None = None

    def _newest(self) -> tuple[set[int], _dt.datetime | None]:
        """The hours that have samples, and the time of the newest one, which only the last hour is read for."""
        stored = self.store.read(TABLE)
        if stored is None:
            return set(), None
        if self._hours is None:
            self._hours = {r[0] for r in stored.select(HOUR).distinct().collect()}
        return self._hours, stored.where(F.col(HOUR) == max(self._hours)).agg(F.max("ts")).first()[0] if self._hours else None

    def add(self, samples: DataFrame) -> None:
        """Store the samples that aren't stored yet and haven't expired, and drop the hours that have.

        Adding the same samples again changes nothing. Superseded files are deleted after the store's grace.
        """
        samples = with_hour(samples.select(*KEY, "value")).persist()
        try:
            coming = {r[HOUR]: r["newest"] for r in samples.groupBy(HOUR).agg(F.max("ts").alias("newest")).collect()}
            hours, newest = self._newest()
            if not coming:
                return
            oldest = max(t for t in (newest, *coming.values()) if t is not None) - self.retention
            limit = int(oldest.timestamp() // 3600)
            touched = sorted(h for h in coming if h >= limit)
            expired = sorted(h for h in hours if h < limit)
            fresh = samples.where((F.col("ts") > F.lit(oldest)) & F.col(HOUR).isin(touched)).dropDuplicates(KEY)
            if hours & set(touched):
                kept = self.store.read(TABLE).where(F.col(HOUR).isin(touched))
                fresh = kept.unionByName(fresh.join(kept.select(*KEY), KEY, "left_anti"))
            self.store.publish(TABLE, fresh, [HOUR], cluster_by=["metric", "job", "instance"], partitions=[*touched, *expired])
            self._hours = (hours | set(touched)) - set(expired)
            self.store.remove_superseded(TABLE, self.grace)
        finally:
            samples.unpersist()

    def read(self) -> DataFrame:
        """The stored samples that are younger than the retention before the newest one."""
        _, newest = self._newest()
        if newest is None:
            return self.store.spark.createDataFrame([], "metric string, job string, instance string, labels string, ts timestamp, value double")
        return self.store.read(TABLE).where(F.col("ts") > F.lit(newest - self.retention)).select(*KEY, "value")


def stream_store_samples(stream: DataFrame, metrics: MetricStore, checkpoint: str, once: bool = True, interval_seconds: int = 10) -> StreamingQuery:
    """Keep ``metrics`` current from a stream of scrapes. A batch that is run again after a stop adds nothing twice."""
    writer = stream.writeStream.foreachBatch(lambda batch, _: metrics.add(batch)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=f"{interval_seconds} seconds")).start()


STORED_SAMPLES_SQL = """
SELECT metric, job, instance, labels, ts, any_value(value) AS value FROM samples
WHERE ts > (SELECT max(ts) FROM samples) - INTERVAL 2 DAY GROUP BY ALL
"""
