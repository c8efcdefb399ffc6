"""Time-series operators over metric samples ``(metric, job, instance, labels, ts, value)``.

A series is one metric, job, instance and label string. Results are evaluated
on a grid of times that are whole multiples of a step (60 s by default).

Every operator shuffles the samples once, hash-partitioned by series, and
sorts them by time inside each partition: ``lag``/``lead`` then see a
series' neighbours, and the later grouping by (series, grid time) reuses the
same partitioning, so no second exchange is planned. A series grows with its
time span, not with the number of series, so no task holds an unbounded
group. Everything is a built-in expression; there is no Python in the path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["metric", "job", "instance", "labels"]
MICROS = 1_000_000
STEP_SECONDS = 60

COUNTER_SUFFIXES = ("_total", "_bucket")
GAUGES = ("threads_active", "threads_peak", "requests_in_flight", "queue_depth", "breaker_open", "up",
          "db_reachable")


# ------------------------------------------------------------------ labels and selection

def label_value(name: str, labels: str | Column = "labels") -> Column:
    """Value of label ``name`` in a 'k=v,k=v' label string; '' when the label is absent."""
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.regexp_extract(col, f"(?:^|,){re.escape(name)}=([^,]*)", 1)


def whole_match(value: Column, regex: str) -> Column:
    """A regex that must match the whole value, as label matchers do."""
    return value.rlike(rf"\A(?:{regex})\z")


def select_series(samples: DataFrame, metric: str | None = None, eq: dict[str, str] | None = None,
                  regex: dict[str, str] | None = None) -> DataFrame:
    """Samples of ``metric`` whose labels equal ``eq`` and whole-match ``regex``.

    ``job`` and ``instance`` are matched as columns, any other name as a label
    from the label string (absent labels are the empty string). Pushed down
    as plain filters, so the metric and job predicates reach the scan.
    """
    cond = F.lit(True)
    if metric is not None:
        cond = cond & (F.col("metric") == F.lit(metric))

    def value_of(name: str) -> Column:
        return F.col(name) if name in ("job", "instance", "metric") else label_value(name)

    for k, v in (eq or {}).items():
        cond = cond & (value_of(k) == F.lit(v))
    for k, v in (regex or {}).items():
        cond = cond & whole_match(value_of(k), v)
    return samples.where(cond)


def is_counter(metric: str | Column = "metric") -> Column:
    col = F.col(metric) if isinstance(metric, str) else metric
    cond = F.lit(False)
    for suffix in COUNTER_SUFFIXES:
        cond = cond | col.endswith(suffix)
    return cond


# ------------------------------------------------------------------ grid helpers

def _micros(ts: str = "ts") -> Column:
    return F.unix_micros(F.col(ts))


def _grid_indexes(lo_us: Column, hi_us: Column, step_us: int) -> Column:
    """Grid indexes m with lo <= m * step <= hi (empty when none)."""
    m0 = F.ceil(lo_us / F.lit(step_us)).cast("bigint")
    m1 = F.floor(hi_us / F.lit(step_us)).cast("bigint")
    return F.when(m1 >= m0, F.sequence(m0, m1)).otherwise(F.array().cast("array<bigint>"))


def grid_time(index: str | Column = "m", step_seconds: int = STEP_SECONDS) -> Column:
    col = F.col(index) if isinstance(index, str) else index
    return F.timestamp_micros(col * F.lit(step_seconds * MICROS))


def minute_grid(samples: DataFrame, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Every grid time from the first to the last step boundary within the samples' range.

    The range is one global aggregate; the grid is as long as the time span,
    not as large as the data.
    """
    step_us = step_seconds * MICROS
    bounds = samples.agg(F.min(_micros()).alias("lo"), F.max(_micros()).alias("hi"))
    return bounds.select(F.explode(_grid_indexes(F.col("lo"), F.col("hi"), step_us)).alias("m")) \
        .select(grid_time("m", step_seconds).alias("t"))


def _ordered(samples: DataFrame) -> Window:
    return Window.partitionBy(*SERIES).orderBy("us")


# ------------------------------------------------------------------ counters

def counter_windows(samples: DataFrame, range_seconds: int, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Reset-corrected, extrapolated increase of every series over ``(t - range, t]``.

    Rows equal in series and time are one sample. For each series and grid
    time whose window holds n >= 2 samples: delta = last - first plus the
    preceding value at each drop inside the window; span = last - first time;
    gap = span / (n - 1); the distances from the end samples to the window
    edges become gap / 2 when at least 1.1 * gap; with delta > 0 the leading
    distance is capped at span * first / delta; increase = delta * (span +
    lead + trail) / span.

    Output: series columns, ``t``, ``n`` and ``increase``.
    """
    range_us = range_seconds * MICROS
    step_us = step_seconds * MICROS
    s = samples.select(*SERIES, _micros().alias("us"), "value")
    w = _ordered(s)
    s = (s.withColumn("prev_us", F.lag("us").over(w))
          .withColumn("prev_v", F.lag("value").over(w)))
    s = s.where(F.col("prev_us").isNull() | (F.col("us") != F.col("prev_us")))
    s = s.withColumn("reset_add", F.when(F.col("value") < F.col("prev_v"), F.col("prev_v"))
                     .otherwise(F.lit(0.0)))
    # A sample lies in the windows of the grid times t with ts <= t < ts + range.
    s = s.withColumn("m", F.explode(_grid_indexes(F.col("us"), F.col("us") + F.lit(range_us - 1), step_us)))
    agg = s.groupBy(*SERIES, "m").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("us").alias("first_us"), F.max("us").alias("last_us"),
        F.min_by("value", "us").alias("first_v"), F.max_by("value", "us").alias("last_v"),
        F.sum("reset_add").alias("resets"), F.min_by("reset_add", "us").alias("first_reset"),
    ).where(F.col("n") >= 2)
    t_us = F.col("m") * F.lit(step_us)
    delta = F.col("last_v") - F.col("first_v") + F.col("resets") - F.col("first_reset")
    span = (F.col("last_us") - F.col("first_us")) / F.lit(float(MICROS))
    gap = span / (F.col("n") - F.lit(1))
    lead_raw = (F.col("first_us") - (t_us - F.lit(range_us))) / F.lit(float(MICROS))
    trail_raw = (t_us - F.col("last_us")) / F.lit(float(MICROS))
    lead = F.when(lead_raw >= gap * F.lit(1.1), gap / F.lit(2.0)).otherwise(lead_raw)
    trail = F.when(trail_raw >= gap * F.lit(1.1), gap / F.lit(2.0)).otherwise(trail_raw)
    lead = F.when(delta > 0, F.least(lead, span * F.col("first_v") / delta)).otherwise(lead)
    increase = delta * (span + lead + trail) / span
    return agg.select(*SERIES, grid_time("m", step_seconds).alias("t"), "n", increase.alias("increase"))


def counter_increase(samples: DataFrame, range_seconds: int = 300, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Increase per counter series and grid time over the trailing range."""
    out = counter_windows(samples.where(is_counter()), range_seconds, step_seconds)
    return out.select(*SERIES, "t", "increase")


def counter_rate(samples: DataFrame, range_seconds: int = 60, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Per-second rate per counter series and grid time: the increase divided by the range."""
    out = counter_windows(samples.where(is_counter()), range_seconds, step_seconds)
    return out.select(*SERIES, "t", (F.col("increase") / F.lit(float(range_seconds))).alias("rate"))


# ------------------------------------------------------------------ gauges

def gauge_at(samples: DataFrame, lookback_seconds: int = 300, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Value of each series at each grid time: the latest sample in ``[t - lookback, t]``.

    NaN samples are ignored. Each sample is expanded only to the grid times
    for which it is the latest one (up to the next sample, within the
    lookback), so this is an as-of join computed without any join.
    """
    lookback_us = lookback_seconds * MICROS
    step_us = step_seconds * MICROS
    s = samples.where(~F.isnan("value")).select(*SERIES, _micros().alias("us"), "value")
    s = s.withColumn("next_us", F.lead("us").over(_ordered(s)))
    upper = F.when(F.col("next_us").isNull(), F.col("us") + F.lit(lookback_us)) \
        .otherwise(F.least(F.col("next_us") - F.lit(1), F.col("us") + F.lit(lookback_us)))
    s = s.select(*SERIES, "value", F.explode(_grid_indexes(F.col("us"), upper, step_us)).alias("m"))
    return s.select(*SERIES, grid_time("m", step_seconds).alias("t"), "value")


def last_not_null(samples: DataFrame) -> DataFrame:
    """Each series reduced to its latest non-null, non-NaN sample (time and value)."""
    valid = samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return valid.groupBy(*SERIES).agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))


# ------------------------------------------------------------------ vector algebra

def sum_by(vector: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """Sum of ``value`` per grid time and the ``by`` columns (partially aggregated)."""
    return vector.groupBy("t", *by).agg(F.sum(value).alias("value"))


def max_by_labels(vector: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    return vector.groupBy("t", *by).agg(F.max(value).alias("value"))


def add_vectors(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
    """Elementwise sum where both sides have a value; no row when either is missing."""
    return a.withColumnRenamed("value", "a").join(b.withColumnRenamed("value", "b"), on, "inner") \
        .select(*on, (F.col("a") + F.col("b")).alias("value"))


def or_default(vector: DataFrame, grid: DataFrame, default: float = 0.0) -> DataFrame:
    """The vector on every grid time, ``default`` where it has no value."""
    return grid.join(vector, "t", "left").select("t", F.coalesce("value", F.lit(default)).alias("value"))


def threshold_status(value: Column, steps: list[tuple[float, str]], base: str) -> Column:
    """Band a value: ``base`` below the first step, else the colour of the highest step reached."""
    expr = F.lit(base)
    for bound, colour in steps:
        expr = F.when(value >= F.lit(bound), F.lit(colour)).otherwise(expr)
    return F.when(value.isNull(), F.lit(None)).otherwise(expr)


def series_table(vector: DataFrame, labels: list[str], rename: dict[str, str]) -> DataFrame:
    """Labels as plain columns (empty when absent); time and metric name dropped; value renamed."""
    cols = [F.col(c) for c in ("job", "instance") if c in vector.columns]
    cols += [label_value(k).alias(k) for k in labels]
    cols += [F.col(src).alias(dst) for src, dst in rename.items()]
    return vector.select(*cols)


def histogram_quantile(buckets: DataFrame, q: float, by: list[str], value: str = "value") -> DataFrame:
    """Quantile ``q`` from cumulative bucket rates ``(t, by..., le, value)``.

    Counts are made non-decreasing, rank = q * count(+Inf), reached within the
    rounding of sums, and the result is
    interpolated linearly inside the first bucket reaching the rank (from 0
    for the first bucket). A rank in the +Inf bucket gives the highest finite
    bound. Without observations or without a +Inf bucket the result is null.
    A group holds one entry per bucket bound, a fixed and small number.
    """
    le = F.when(F.col("le") == F.lit("+Inf"), F.lit(float("inf"))).otherwise(F.col("le").try_cast("double"))
    per_le = buckets.select("t", *by, le.alias("le"), F.col(value).alias("cnt")) \
        .where(F.col("le").isNotNull()) \
        .groupBy("t", *by, "le").agg(F.sum("cnt").alias("cnt"))
    grouped = per_le.groupBy("t", *by).agg(F.array_sort(F.collect_list(F.struct("le", "cnt"))).alias("b"))
    mono = F.expr("transform(b, (x, i) -> named_struct('le', x.le, 'cnt', "
                  "array_max(transform(slice(b, 1, i + 1), y -> y.cnt))))")
    out = grouped.select("t", *by, mono.alias("b"))
    n = F.size("b")
    last = F.element_at("b", -1)
    total = last["cnt"]
    rank = F.lit(q) * total
    idx = F.array_position(F.transform("b", lambda x: x["cnt"] >= rank * F.lit(1 - 1e-9)), True)
    upper = F.element_at("b", idx.cast("int"))
    prev = F.when(idx > 1, F.element_at("b", (idx - 1).cast("int")))
    lower_le = F.coalesce(prev["le"], F.lit(0.0))
    lower_cnt = F.coalesce(prev["cnt"], F.lit(0.0))
    bucket_n = upper["cnt"] - lower_cnt
    interp = lower_le + (upper["le"] - lower_le) * F.when(bucket_n > 0, (rank - lower_cnt) / bucket_n) \
        .otherwise(F.lit(1.0))
    highest_finite = F.when(n >= 2, F.element_at("b", -2)["le"])
    result = (F.when((n < 2) | (last["le"] != F.lit(float("inf"))) | (total <= 0) | total.isNull(), F.lit(None))
              .when(upper["le"] == F.lit(float("inf")), highest_finite)
              .when((idx == 1) & (upper["le"] <= 0), upper["le"])
              .otherwise(interp))
    return out.select("t", *by, result.cast("double").alias("value"))
