"""Ordered computations per key that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. Here the rows are cut into buckets by quantiles of the first
ordering column (computed from a sample, so buckets hold similar numbers of
rows) and hash-partitioned once by (key, bucket). Every bucket of a key
follows the previous one in order, so each bucket computes its local
running values, a small table of per-(key, bucket) totals (aggregated on
the map side before any shuffle) gives each bucket the offset of the buckets
before it, and a join on (key, bucket) adds the offsets back. The big side is
shuffled once; a hot key is spread over as many buckets as there are
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "_bucket"
QUANTILE_ERROR = 0.001


def _numeric(df: DataFrame, column: str) -> Column:
    kind = df.schema[column].dataType
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    if isinstance(kind, T.DateType):
        return F.unix_date(F.col(column)).cast("double")
    return F.col(column).cast("double")


def _count_below(x: Column, cuts: list[float], lo: int, hi: int) -> Column:
    """Number of ``cuts`` strictly below ``x``, as a balanced tree of comparisons (log2 depth)."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(x > F.lit(cuts[mid]), _count_below(x, cuts, mid + 1, hi)).otherwise(_count_below(x, cuts, lo, mid))


def with_order_buckets(df: DataFrame, order_column: str, buckets: int) -> DataFrame:
    """Add ``_bucket``: the quantile bucket of ``order_column`` (0 .. buckets - 1), monotone in it.

    The cut points come from ``approxQuantile`` (one sampling pass; a handful
    of numbers reach the driver). Nulls, which sort first, fall in bucket 0.
    """
    x = _numeric(df, order_column)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.select(x.alias("_x")).approxQuantile("_x", probs, min(QUANTILE_ERROR, 0.25 / buckets)))) if probs else []
    return df.withColumn(_BUCKET, _count_below(x, cuts, 0, len(cuts)).cast("int"))


def _split(df: DataFrame, keys: list[str], order: list[str], partitions: int | None) -> tuple[DataFrame, DataFrame]:
    """The rows with their bucket, before and after the one shuffle by (key, bucket)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    bucketed = df if _BUCKET in df.columns else with_order_buckets(df, order[0], n)
    return bucketed, bucketed.repartition(n, *[F.col(c) for c in keys], F.col(_BUCKET))


def prefix_sums(df: DataFrame, keys: list[str], order: list[str], values: dict[str, Column],
                partitions: int | None = None) -> DataFrame:
    """Add a column for each of ``values``: its running sum per ``keys`` in ``order``, current row included.

    ``order`` must make rows of a key unique (append a tie-breaking column).
    Rows that have their bucket from :func:`with_order_buckets` keep it.
    """
    bucketed, parted = _split(df.withColumns({f"_val_{c}": v for c, v in values.items()}), keys, order, partitions)
    local_w = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = parted.withColumns({f"_local_{c}": F.sum(f"_val_{c}").over(local_w) for c in values})
    # Totals from the rows before the shuffle: combined on the map side, only partial sums move.
    totals = bucketed.groupBy(*keys, _BUCKET).agg(*[F.sum(f"_val_{c}").alias(f"_tot_{c}") for c in values])
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _BUCKET, *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in values])
    joined = local.join(offsets, [*keys, _BUCKET], "inner")
    return joined.withColumns({c: F.col(f"_local_{c}") + F.col(f"_off_{c}") for c in values}) \
        .drop(*[f"_{part}_{c}" for part in ("val", "local", "off") for c in values], *([] if _BUCKET in df.columns else [_BUCKET]))


def prefix_sum(df: DataFrame, keys: list[str], order: list[str], value: str | Column, out: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``out``: the running sum of one ``value`` (see :func:`prefix_sums`)."""
    return prefix_sums(df, keys, order, {out: F.col(value) if isinstance(value, str) else value}, partitions)


def sequence_number(df: DataFrame, keys: list[str], order: list[str], out: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1, 2, ... per ``keys`` in ``order`` (a ``row_number`` that tolerates hot keys)."""
    return prefix_sum(df, keys, order, F.lit(1).cast("bigint"), out, partitions)


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row per ``keys`` in ``order`` (a hot-key-safe ``lag``).

    Inside a bucket the previous row is found by a local ``lag``; the first
    row of a bucket takes the last value of the key's preceding non-empty
    bucket, from a small table of per-bucket last values.
    """
    bucketed, parted = _split(df, keys, order, partitions)
    local_w = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    local = parted.withColumn("_lag", F.lag(value).over(local_w)) \
        .withColumn("_first", F.row_number().over(local_w) == 1)
    lasts = bucketed.groupBy(*keys, _BUCKET).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET)
    carried = lasts.select(*keys, _BUCKET, F.lag("_last").over(before).alias("_carry"))
    joined = local.join(carried, [*keys, _BUCKET], "inner")
    return joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))) \
        .drop("_lag", "_first", "_carry", _BUCKET)
