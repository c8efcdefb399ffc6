"""Metric operators and dashboard panels against hand-worked cases and their SQL statements."""

from __future__ import annotations

import datetime as _dt

import pytest
from conftest import assert_same

from outpost.operators import series as S
from outpost.plans import dashboard as D
from outpost.plans.metric_store import KEY, STORED_SAMPLES_SQL, MetricStore
from outpost.sources.tables import SCHEMAS, read_table

DASHBOARD = {
    "request_rate_total", "reroutes_5m", "open_breakers", "threads", "delivery_rate_by_service", "latency_p95_by_service",
    "requests_in_flight", "queue_depth", "breaker_state", "event_rates_by_topic", "saga_compensations_5m", "breaker_state_by_target",
    "ledger_operation_rate", "replicas_up", "replicas_db_reachable",
    *(f"{what}_{group}" for group in ("play", "build", "combat") for what in ("request_rate", "latency_p95", "error_rate_5xx")),
}


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _samples(spark, rows):
    base = _dt.datetime(2026, 11, 20, 0, 0, 0)
    data = [("c_total", "j", "i", "", base + _dt.timedelta(seconds=s), float(v)) for s, v in rows]
    return spark.createDataFrame(data, SCHEMAS["samples"])


def test_counter_increase_worked_examples(spark):
    # Ten-second samples inside (0, 60] of the window ending at t = 00:01.
    steady = _samples(spark, [(10 * k, 10 * (k + 10)) for k in range(1, 7)])
    out = {r["t"]: r["increase"] for r in S.counter_increase(steady, 60).collect()}
    assert out[_dt.datetime(2026, 11, 20, 0, 1)] == pytest.approx(60.0)
    reset = _samples(spark, list(zip(range(10, 70, 10), [110, 120, 130, 10, 20, 30])))
    out = {r["t"]: r["increase"] for r in S.counter_increase(reset, 60).collect()}
    assert out[_dt.datetime(2026, 11, 20, 0, 1)] == pytest.approx(60.0)


def test_counter_needs_two_samples_and_drops_copies(spark):
    one = _samples(spark, [(30, 5), (30, 5)])
    assert S.counter_increase(one, 60).count() == 0


def test_gauge_at_lookback(spark):
    g = spark.createDataFrame([("up", "j", "i", "", _dt.datetime(2026, 11, 20, 0, 0, 30), 1.0),
                               ("up", "j", "i", "", _dt.datetime(2026, 11, 20, 0, 2, 10), float("nan"))],
                              SCHEMAS["samples"])
    ts = sorted(r["t"] for r in S.gauge_at(g, 300).collect())
    assert ts[0] == _dt.datetime(2026, 11, 20, 0, 1)
    assert ts[-1] == _dt.datetime(2026, 11, 20, 0, 5)
    assert len(ts) == 5


def test_histogram_quantile_interpolates(spark):
    rows = [(_dt.datetime(2026, 11, 20), "j", le, c) for le, c in
            [("0.1", 50.0), ("0.5", 90.0), ("1", 100.0), ("+Inf", 100.0)]]
    df = spark.createDataFrame(rows, "t timestamp, job string, le string, value double")
    v = S.histogram_quantile(df, 0.95, ["job"]).first()["value"]
    assert v == pytest.approx(0.5 + 0.5 * (95 - 90) / 10)
    empty = spark.createDataFrame([(_dt.datetime(2026, 11, 20), "j", "+Inf", 0.0)], df.schema)
    assert S.histogram_quantile(empty, 0.95, ["job"]).first()["value"] is None


@pytest.mark.parametrize("fn,sql", [
    (D.counter_increase, D.COUNTER_INCREASE_SQL),
    (D.counter_rate, D.COUNTER_RATE_SQL),
    (D.gauge_at, D.GAUGE_AT_SQL),
    (D.last_value_per_series, D.LAST_VALUE_PER_SERIES_SQL),
    (D.select_series_panel, D.SELECT_SERIES_SQL),
    (D.delivery_rate_by_service, D.DELIVERY_RATE_BY_SERVICE_SQL),
    (D.error_rate_5xx_by_job, D.ERROR_RATE_5XX_BY_JOB_SQL),
    (D.request_rate_by_instance, D.REQUEST_RATE_BY_INSTANCE_SQL),
    (D.ledger_operation_rate, D.LEDGER_OPERATION_RATE_SQL),
    (D.event_rates_by_topic, D.EVENT_RATES_BY_TOPIC_SQL),
    (D.saga_compensations_5m, D.SAGA_COMPENSATIONS_5M_SQL),
    (D.request_rate_total, D.REQUEST_RATE_TOTAL_SQL),
    (D.reroutes_5m, D.REROUTES_5M_SQL),
    (D.open_breakers, D.OPEN_BREAKERS_SQL),
    (D.breaker_state_by_target, D.BREAKER_STATE_BY_TARGET_SQL),
    (D.replicas_up, D.REPLICAS_UP_SQL),
    (D.breaker_table, D.BREAKER_TABLE_SQL),
])
def test_panels_match_sql(spark, root, fn, sql):
    assert_same(fn(read_table(spark, root, "samples")), root, sql)


def test_service_dashboard_has_every_panel(spark, small):
    df = D.service_dashboard(read_table(spark, small, "samples"))
    panels = {r[0] for r in df.select("panel").distinct().collect()}
    assert panels <= DASHBOARD and len(DASHBOARD) == 24
    assert panels >= {"latency_p95_play", "latency_p95_build", "latency_p95_combat", "request_rate_build", "threads"}
    # One 95th percentile for each job and time, over all its instances.
    p95 = df.where("panel = 'latency_p95_play'")
    assert p95.count() == p95.select("t", "labels.job").distinct().count() and set(p95.first().labels) == {"job"}
    assert df.columns == ["panel", "t", "labels", "value"]


def test_expire_samples(spark, root, tmp_path):
    kept = D.expire_samples_job(spark, root, str(tmp_path / "store"), _dt.timedelta(0))
    assert_same(kept, root, D.EXPIRE_SAMPLES_SQL)
    # No file of an expired sample is left.
    stored = spark.read.parquet(str(tmp_path / "store" / "samples" / "data"))
    assert stored.count() == kept.count()


def _batches(spark, root: str) -> list:
    """The samples in five batches by time, each with some rows of the one before and of the first again."""
    samples = read_table(spark, root, "samples").orderBy("ts").collect()
    step = len(samples) // 5 + 1
    parts = [samples[max(i - 50, 0):i + step] + samples[i % 7:i:97] for i in range(0, len(samples), step)]
    return [spark.createDataFrame(part, SCHEMAS["samples"]) for part in parts]


def test_metric_store_keeps_each_sample_once_and_frees_the_disk(spark, root, tmp_path):
    store, files = str(tmp_path / "store"), tmp_path / "store" / "samples" / "data"
    metrics = MetricStore(spark, store, grace=_dt.timedelta(0))
    *most, last = _batches(spark, root)
    for batch in most:
        metrics.add(batch)
        rows = spark.read.parquet(str(files))
        newest, oldest = rows.agg({"ts": "max"}).first()[0], rows.agg({"ts": "min"}).first()[0]
        assert newest - oldest < _dt.timedelta(days=2, hours=1) and rows.count() == rows.dropDuplicates(KEY).count()
    # A stop: another process goes on, and begins with the batch that may have been stored already.
    metrics = MetricStore(spark, store, grace=_dt.timedelta(0))
    metrics.add(most[-1])
    metrics.add(last)
    assert_same(metrics.read().drop("value"), root, STORED_SAMPLES_SQL)
    assert metrics.read().count() == metrics.read().intersect(read_table(spark, root, "samples").select(*KEY, "value")).count()
    before = metrics.read().count()
    metrics.add(last.limit(0))
    assert metrics.read().count() == before
