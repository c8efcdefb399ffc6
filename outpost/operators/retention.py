"""Retention: keep the rows younger than a time-to-live before a given time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Time-to-live of the stores whose retention the jobs reproduce.
ZOMBIE_INSTANCE_TTL = _dt.timedelta(hours=4)
METRIC_RETENTION = _dt.timedelta(days=2)


def expire_rows(df: DataFrame, ts: str, ttl: _dt.timedelta, as_of: _dt.datetime) -> DataFrame:
    """Rows with ``ts`` after ``as_of - ttl``.

    ``as_of`` is a literal, so the filter is pushed into the scan and prunes
    day partitions of a table partitioned by time.
    """
    return df.where(F.col(ts) > F.lit(as_of - ttl))


def newest(df: DataFrame, ts: str):
    """The newest ``ts`` of ``df`` (one aggregate; a single value reaches the driver)."""
    return df.agg(F.max(ts)).first()[0]
