"""The service dashboard's metric panels, computed from raw samples.

Each panel is a DataFrame function of the samples table. The SQL constants
restate the per-series computations and several panels in plain SQL over a
``samples`` view, as an independent check used by the tests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpost.operators import series as S
from outpost.operators.retention import METRIC_RETENTION, expire_rows, newest
from outpost.plans.metric_store import HOUR, TABLE, drop_expired, with_hour
from outpost.session import reliable_checkpoint
from outpost.sources.store import GRACE, TableStore
from outpost.sources.tables import read_table

RETENTION = METRIC_RETENTION
#: Services that the dashboard shows together, each group with its requests, latency and errors.
SERVICE_GROUPS = {"play": ["players", "exams"], "build": ["bases", "crafting"], "combat": ["hordes", "ledger"]}


class SeriesViews:
    """Per-series rates, increases and gauge values that panels read by metric.

    For a single panel the metric filter is applied before the per-series
    window, so it reaches the scan. For the whole dashboard
    (``shared=True``) each view is computed once over all metrics and
    materialized with a reliable checkpoint, and every panel filters it.
    """

    def __init__(self, samples: DataFrame, shared: bool = False):
        self.samples = samples
        self.shared = shared
        self._cache: dict[str, DataFrame] = {}

    def _view(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = reliable_checkpoint(build(self.samples))
        return self._cache[name]

    def rate(self, metric: str, range_seconds: int = 60) -> DataFrame:
        if self.shared and range_seconds == 60:
            return self._view("rate", lambda s: S.counter_rate(s, 60)).where(F.col("metric") == F.lit(metric)) \
                .withColumnRenamed("rate", "value")
        return S.counter_rate(S.select_series(self.samples, metric), range_seconds).withColumnRenamed("rate", "value")

    def increase(self, metric: str, range_seconds: int = 300) -> DataFrame:
        if self.shared and range_seconds == 300:
            return self._view("increase", lambda s: S.counter_increase(s, 300)) \
                .where(F.col("metric") == F.lit(metric)).withColumnRenamed("increase", "value")
        return S.counter_increase(S.select_series(self.samples, metric), range_seconds) \
            .withColumnRenamed("increase", "value")

    def gauge(self, metric: str) -> DataFrame:
        if self.shared:
            return self._view("gauge", lambda s: S.gauge_at(s.where(F.col("metric").isin(*S.GAUGES)), 300)) \
                .where(F.col("metric") == F.lit(metric))
        return S.gauge_at(S.select_series(self.samples, metric), 300)

    def grid(self) -> DataFrame:
        if self.shared:
            return self._view("grid", S.minute_grid)
        return S.minute_grid(self.samples)


def _views(samples: DataFrame, views: SeriesViews | None) -> SeriesViews:
    return views if views is not None else SeriesViews(samples)


def _with_labels(vector: DataFrame, names: list[str]) -> DataFrame:
    return vector.select("*", *[S.label_value(n).alias(n) for n in names])


# ------------------------------------------------------------------ per-series views

def select_series_panel(samples: DataFrame) -> DataFrame:
    """Gateway HTTP samples whose status code is a 5xx (whole-value match)."""
    return S.select_series(samples, "http_requests_total", eq={"job": "gateway"}, regex={"code": "5.."})


def counter_increase(samples: DataFrame) -> DataFrame:
    return S.counter_increase(samples, 300)


def counter_rate(samples: DataFrame) -> DataFrame:
    return S.counter_rate(samples, 60)


def gauge_at(samples: DataFrame) -> DataFrame:
    return S.gauge_at(samples.where(F.col("metric").isin(*S.GAUGES)), 300)


def last_value_per_series(samples: DataFrame) -> DataFrame:
    return S.last_not_null(samples).select(*S.SERIES, "ts", "value")


# ------------------------------------------------------------------ panels

def request_rate_total(samples: DataFrame, views: SeriesViews | None = None) -> DataFrame:
    """HTTP plus gRPC request rate per grid minute; 0 when either part is absent."""
    v = _views(samples, views)
    a = S.sum_by(v.rate("http_requests_total"), [])
    b = S.sum_by(v.rate("grpc_server_handled_total"), [])
    both = S.add_vectors(a, b, ["t"])
    return S.or_default(both, v.grid())


def reroutes_5m(samples: DataFrame, views: SeriesViews | None = None) -> DataFrame:
    """Gateway reroutes over the last five minutes, summed over series, 0 when none."""
    v = _views(samples, views)
    inc = S.sum_by(v.increase("gateway_reroutes_total"), [])
    return S.or_default(inc, v.grid())


def open_breakers(samples: DataFrame, views: SeriesViews | None = None) -> DataFrame:
    """Open breakers per grid minute (0 when none), red from one."""
    v = _views(samples, views)
    total = S.or_default(S.sum_by(v.gauge("breaker_open"), []), v.grid())
    return total.select("t", "value",
                        S.threshold_status(F.col("value"), [(1.0, "red")], "green").alias("status"))


def delivery_rate_by_service(samples: DataFrame, views: SeriesViews | None = None) -> DataFrame:
    v = _with_labels(_views(samples, views).rate("bus_events_received_total"), ["outcome"])
    return S.sum_by(v, ["job", "outcome"]).select("t", "job", "outcome", "value")


def error_rate_5xx_by_job(samples: DataFrame, views: SeriesViews | None = None) -> DataFrame:
    """5xx request rate per job and status code; the per-job panel sums over code."""
    if views is not None and views.shared:
        rates = views.rate("http_requests_total").where(S.whole_match(S.label_value("code"), "5.."))
    else:
        picked = S.select_series(samples, "http_requests_total", regex={"code": "5.."})
        rates = S.counter_rate(picked, 60).withColumnRenamed("rate", "value")
    v = _with_labels(rates, ["code"])
    return S.sum_by(v, ["job", "code"]).select("t", "job", "code", "value")


def error_rate_5xx_per_job(samples: DataFrame, views: SeriesViews | None = None) -> DataFrame:
    return S.sum_by(error_rate_5xx_by_job(samples, views), ["job"]).select("t", "job", "value")


def request_rate_by_instance(samples: DataFrame, views: SeriesViews | None = None) -> DataFrame:
    return S.sum_by(_views(samples, views).rate("http_requests_total"), ["job", "instance"]) \
        .select("t", "job", "instance", "value")


def event_rates_by_topic(samples: DataFrame, views: SeriesViews | None = None) -> DataFrame:
    """Published and received event rates per job, topic and outcome."""
    parts = []
    for direction, metric in (("published", "bus_events_published_total"),
                              ("received", "bus_events_received_total")):
        v = _with_labels(_views(samples, views).rate(metric), ["topic", "outcome"])
        parts.append(S.sum_by(v, ["job", "topic", "outcome"]).select(
            F.lit(direction).alias("direction"), "t", "job", "topic", "outcome", "value"))
    return parts[0].unionByName(parts[1])


def saga_compensations_5m(samples: DataFrame, views: SeriesViews | None = None) -> DataFrame:
    v = _with_labels(_views(samples, views).increase("saga_compensations_total"), ["outcome"])
    return S.sum_by(v, ["job", "outcome"]).select("t", "job", "outcome", "value")


def breaker_state_by_target(samples: DataFrame, views: SeriesViews | None = None) -> DataFrame:
    """Breaker state per calling job and target: open if open on any replica."""
    v = _with_labels(_views(samples, views).gauge("breaker_open"), ["target"])
    return S.max_by_labels(v, ["job", "target"]).select("t", "job", "target", "value")


def ledger_operation_rate(samples: DataFrame, views: SeriesViews | None = None) -> DataFrame:
    v = _with_labels(_views(samples, views).rate("ledger_operations_total"), ["type", "outcome"])
    return S.sum_by(v, ["type", "outcome"]).select("t", "type", "outcome", "value")


def replicas_up(samples: DataFrame, views: SeriesViews | None = None) -> DataFrame:
    """Replicas up and replicas reaching their database per job, banded red, orange, green."""
    parts = []
    for panel, metric in (("up", "up"), ("db", "db_reachable")):
        parts.append(S.sum_by(_views(samples, views).gauge(metric), ["job"]).select(
            F.lit(panel).alias("panel"), "t", "job", "value"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("status", S.threshold_status(F.col("value"), [(1.0, "orange"), (3.0, "green")], "red"))


def breaker_table(samples: DataFrame) -> DataFrame:
    """Current breaker state of every replica and target, at the newest breaker sample."""
    br = S.select_series(samples, "breaker_open")
    as_of = br.agg(F.max("ts")).first()[0]
    br = br.where(~F.isnan("value"))
    if as_of is None:
        return S.series_table(br.groupBy(*S.SERIES).agg(F.max_by("value", "ts").alias("state")),
                              ["target"], {"state": "state"})
    # A literal time range, so the filter is pushed down to the scan.
    recent = br.where((F.col("ts") <= F.lit(as_of)) & (F.col("ts") >= F.lit(as_of - _dt.timedelta(seconds=300))))
    latest = recent.groupBy(*S.SERIES).agg(F.max_by("value", "ts").alias("state"))
    return S.series_table(latest, ["target"], {"state": "state"})


def latency_p95_by(samples: DataFrame, by: list[str], q: float = 0.95, views: SeriesViews | None = None) -> DataFrame:
    """p95 request latency from the duration histogram's bucket rates, per ``by``."""
    v = _with_labels(_views(samples, views).rate("http_request_duration_seconds_bucket"), ["le"])
    summed = v.groupBy("t", *by, "le").agg(F.sum("value").alias("value"))
    return S.histogram_quantile(summed, q, by)


def latency_p95_by_service(samples: DataFrame) -> DataFrame:
    """p95 request latency in seconds per job and minute."""
    return latency_p95_by(samples, ["job"]).withColumnRenamed("value", "p95")


def expire_samples(samples: DataFrame, as_of: _dt.datetime, retention: _dt.timedelta = RETENTION) -> DataFrame:
    """Samples younger than the retention before ``as_of`` (a pushed-down time filter)."""
    return expire_rows(samples, "ts", retention, as_of)


def expire_samples_job(spark: SparkSession, root: str, store_root: str, grace: _dt.timedelta = GRACE) -> DataFrame:
    """Store the samples, drop those that have expired from the stored table, and return it.

    ``as_of`` is the newest sample time. Files of dropped samples are deleted ``grace`` after their replacement.
    """
    samples = read_table(spark, root, "samples")
    store = TableStore(spark, store_root)
    store.publish(TABLE, with_hour(samples), [HOUR], cluster_by=["metric", "job", "instance"])
    if (as_of := newest(samples, "ts")) is not None:
        drop_expired(store, as_of - RETENTION, grace)
    return store.read(TABLE).select(*samples.columns)


# ------------------------------------------------------------------ the whole dashboard

def _labels_map(df: DataFrame, names: list[str]) -> F.Column:
    if not names:
        return F.create_map().cast("map<string,string>")
    pairs = []
    for n in names:
        pairs += [F.lit(n), F.col(n).cast("string")]
    return F.create_map(*pairs)


def service_dashboard(samples: DataFrame) -> DataFrame:
    """All metric panels as one long table ``(panel, t, labels, value)``.

    The per-series rate, increase and gauge views are computed once and
    shared by every panel (see :class:`SeriesViews`).
    """
    views = SeriesViews(samples, shared=True)

    def panel(name: str, df: DataFrame, labels: list[str]) -> DataFrame:
        return df.select(F.lit(name).alias("panel"), "t", _labels_map(df, labels).alias("labels"),
                         F.col("value").cast("double").alias("value"))

    def gauge_panel(name: str, metric: str) -> DataFrame:
        return panel(name, views.gauge(metric), ["job", "instance"])

    threads = [views.gauge(f"threads_{state}").select("t", F.lit(state).alias("state"), "job", "instance", "value") for state in ("active", "peak")]
    p95, requests = latency_p95_by(samples, ["job"], views=views), request_rate_by_instance(samples, views)
    errors, errors_by_code = error_rate_5xx_per_job(samples, views), error_rate_5xx_by_job(samples, views)
    replicas = replicas_up(samples, views)
    p = [
        panel("request_rate_total", request_rate_total(samples, views), []),
        panel("reroutes_5m", reroutes_5m(samples, views), []),
        panel("open_breakers", open_breakers(samples, views), []),
        panel("threads", threads[0].unionByName(threads[1]), ["state", "job", "instance"]),
        panel("delivery_rate_by_service", delivery_rate_by_service(samples, views), ["job", "outcome"]),
        panel("latency_p95_by_service", p95, ["job"]),
        gauge_panel("requests_in_flight", "requests_in_flight"),
        gauge_panel("queue_depth", "queue_depth"),
        panel("breaker_state", views.gauge("breaker_open").select(
            "t", "job", "instance", S.label_value("target").alias("target"), "value"),
            ["job", "instance", "target"]),
        panel("event_rates_by_topic", event_rates_by_topic(samples, views), ["direction", "job", "topic", "outcome"]),
        panel("saga_compensations_5m", saga_compensations_5m(samples, views), ["job", "outcome"]),
        panel("breaker_state_by_target", breaker_state_by_target(samples, views), ["job", "target"]),
        panel("ledger_operation_rate", ledger_operation_rate(samples, views), ["type", "outcome"]),
        panel("replicas_up", replicas.where(F.col("panel") == "up"), ["job"]),
        panel("replicas_db_reachable", replicas.where(F.col("panel") == "db"), ["job"]),
    ]
    for group, jobs in SERVICE_GROUPS.items():
        own = F.col("job").isin(*jobs)
        p += [
            panel(f"request_rate_{group}", requests.where(own), ["job", "instance"]),
            panel(f"latency_p95_{group}", p95.where(own), ["job"]),
            panel(f"error_rate_5xx_{group}", errors_by_code.where(own), ["job", "code"]) if group == "combat" else
            panel(f"error_rate_5xx_{group}", errors.where(own), ["job"]),
        ]
    out = p[0]
    for part in p[1:]:
        out = out.unionByName(part)
    return out


# ------------------------------------------------------------------ the same results as SQL

def _counter_cte(range_seconds: int) -> str:
    r = range_seconds * 1_000_000
    return f"""
c_s AS (SELECT DISTINCT metric, job, instance, labels, epoch_us(ts) AS us, value FROM samples
      WHERE suffix(metric, '_total') OR suffix(metric, '_bucket')),
c_l AS (SELECT *, lag(value) OVER (PARTITION BY metric, job, instance, labels ORDER BY us) AS prev_v FROM c_s),
c_g AS (SELECT *, CASE WHEN value < prev_v THEN prev_v ELSE 0 END AS reset_add,
             unnest(range((us + 59999999) // 60000000, (us + {r} - 1) // 60000000 + 1)) AS m FROM c_l),
c_a AS (SELECT metric, job, instance, labels, m, count(*) AS n, min(us) AS fu, max(us) AS lu,
             arg_min(value, us) AS fv, arg_max(value, us) AS lv, sum(reset_add) AS rs,
             arg_min(reset_add, us) AS fr
      FROM c_g GROUP BY ALL HAVING count(*) >= 2),
c_c AS (SELECT *, lv - fv + rs - fr AS delta, (lu - fu) / 1e6 AS span, (lu - fu) / 1e6 / (n - 1) AS gap,
             (fu - (m * 60000000 - {r})) / 1e6 AS lead0, (m * 60000000 - lu) / 1e6 AS trail0 FROM c_a),
c_d AS (SELECT *, CASE WHEN lead0 >= 1.1 * gap THEN gap / 2 ELSE lead0 END AS lead1,
             CASE WHEN trail0 >= 1.1 * gap THEN gap / 2 ELSE trail0 END AS trail FROM c_c),
cw AS (SELECT metric, job, instance, labels, make_timestamp(m * 60000000) AS t,
              delta * (span + CASE WHEN delta > 0 THEN least(lead1, span * fv / delta) ELSE lead1 END + trail)
              / span AS increase
       FROM c_d)"""


def _gauge_cte(metrics: str) -> str:
    return f"""
gs AS (SELECT DISTINCT metric, job, instance, labels, epoch_us(ts) AS us, value FROM samples
       WHERE metric IN ({metrics}) AND NOT isnan(value)),
gg AS (SELECT *, unnest(range((us + 59999999) // 60000000, (us + 300000000) // 60000000 + 1)) AS m FROM gs),
ga AS (SELECT metric, job, instance, labels, make_timestamp(m * 60000000) AS t, arg_max(value, us) AS value
       FROM gg GROUP BY ALL)"""


def _label_sql(name: str) -> str:
    return f"regexp_extract(labels, '(?:^|,){name}=([^,]*)', 1)"


_GAUGE_LIST = ", ".join(f"'{g}'" for g in S.GAUGES)

COUNTER_INCREASE_SQL = f"WITH {_counter_cte(300)} SELECT * FROM cw"
COUNTER_RATE_SQL = f"WITH {_counter_cte(60)} SELECT metric, job, instance, labels, t, increase / 60 AS rate FROM cw"
GAUGE_AT_SQL = f"WITH {_gauge_cte(_GAUGE_LIST)} SELECT * FROM ga"
LAST_VALUE_PER_SERIES_SQL = """
SELECT metric, job, instance, labels, max(ts) AS ts, arg_max(value, ts) AS value
FROM samples WHERE NOT isnan(value) GROUP BY ALL
"""
SELECT_SERIES_SQL = f"""
SELECT * FROM samples WHERE metric = 'http_requests_total' AND job = 'gateway'
  AND regexp_full_match({_label_sql('code')}, '5..')
"""
DELIVERY_RATE_BY_SERVICE_SQL = f"""
WITH {_counter_cte(60)}
SELECT t, job, {_label_sql('outcome')} AS outcome, sum(increase / 60) AS value
FROM cw WHERE metric = 'bus_events_received_total' GROUP BY ALL
"""
ERROR_RATE_5XX_BY_JOB_SQL = f"""
WITH {_counter_cte(60)}
SELECT t, job, {_label_sql('code')} AS code, sum(increase / 60) AS value
FROM cw WHERE metric = 'http_requests_total' AND regexp_full_match({_label_sql('code')}, '5..') GROUP BY ALL
"""
REQUEST_RATE_BY_INSTANCE_SQL = f"""
WITH {_counter_cte(60)}
SELECT t, job, instance, sum(increase / 60) AS value FROM cw WHERE metric = 'http_requests_total' GROUP BY ALL
"""
LEDGER_OPERATION_RATE_SQL = f"""
WITH {_counter_cte(60)}
SELECT t, {_label_sql('type')} AS type, {_label_sql('outcome')} AS outcome, sum(increase / 60) AS value
FROM cw WHERE metric = 'ledger_operations_total' GROUP BY ALL
"""
EVENT_RATES_BY_TOPIC_SQL = f"""
WITH {_counter_cte(60)}
SELECT CASE metric WHEN 'bus_events_published_total' THEN 'published' ELSE 'received' END AS direction,
       t, job, {_label_sql('topic')} AS topic, {_label_sql('outcome')} AS outcome, sum(increase / 60) AS value
FROM cw WHERE metric IN ('bus_events_published_total', 'bus_events_received_total') GROUP BY ALL
"""
LATENCY_P95_BY_SERVICE_SQL = f"""
WITH {_counter_cte(60)},
r AS (SELECT t, job, {_label_sql('le')} AS bound, increase / 60 AS n FROM cw WHERE metric = 'http_request_duration_seconds_bucket'),
b AS (SELECT t, job, CASE bound WHEN '+Inf' THEN 'inf'::DOUBLE ELSE TRY_CAST(bound AS DOUBLE) END AS le, n FROM r),
s AS (SELECT t, job, le, sum(n) AS n FROM b WHERE le IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT t, job, le, max(n) OVER (PARTITION BY t, job ORDER BY le) AS n FROM s),
q AS (SELECT *, coalesce(lag(n) OVER o, 0) AS below, coalesce(lag(le) OVER o, 0) AS lower,
             0.95 * max(CASE WHEN isinf(le) THEN n END) OVER g AS rank, max(CASE WHEN NOT isinf(le) THEN le END) OVER g AS top
      FROM m WINDOW o AS (PARTITION BY t, job ORDER BY le), g AS (PARTITION BY t, job))
SELECT t, job, CASE WHEN any_value(rank) > 0 AND any_value(top) IS NOT NULL THEN
         arg_min(CASE WHEN isinf(le) THEN top ELSE lower + (le - lower) * (rank - below) / (n - below) END, le)
           FILTER (WHERE n >= rank * (1 - 1e-9)) END AS p95
FROM q GROUP BY t, job
"""
SAGA_COMPENSATIONS_5M_SQL = f"""
WITH {_counter_cte(300)}
SELECT t, job, {_label_sql('outcome')} AS outcome, sum(increase) AS value
FROM cw WHERE metric = 'saga_compensations_total' GROUP BY ALL
"""
_GRID_SQL = """grid AS (SELECT make_timestamp(m * 60000000) AS t FROM (
  SELECT unnest(range((min(epoch_us(ts)) + 59999999) // 60000000, max(epoch_us(ts)) // 60000000 + 1)) AS m
  FROM samples))"""
REQUEST_RATE_TOTAL_SQL = f"""
WITH {_counter_cte(60)}, {_GRID_SQL},
a AS (SELECT t, sum(increase / 60) AS v FROM cw WHERE metric = 'http_requests_total' GROUP BY t),
b AS (SELECT t, sum(increase / 60) AS v FROM cw WHERE metric = 'grpc_server_handled_total' GROUP BY t)
SELECT grid.t, coalesce(a.v + b.v, 0) AS value FROM grid LEFT JOIN a ON a.t = grid.t LEFT JOIN b ON b.t = grid.t
"""
REROUTES_5M_SQL = f"""
WITH {_counter_cte(300)}, {_GRID_SQL},
a AS (SELECT t, sum(increase) AS v FROM cw WHERE metric = 'gateway_reroutes_total' GROUP BY t)
SELECT grid.t, coalesce(a.v, 0) AS value FROM grid LEFT JOIN a ON a.t = grid.t
"""
OPEN_BREAKERS_SQL = f"""
WITH {_gauge_cte("'breaker_open'")}, {_GRID_SQL},
a AS (SELECT t, sum(value) AS v FROM ga GROUP BY t)
SELECT grid.t, coalesce(a.v, 0) AS value, CASE WHEN coalesce(a.v, 0) >= 1 THEN 'red' ELSE 'green' END AS status
FROM grid LEFT JOIN a ON a.t = grid.t
"""
BREAKER_STATE_BY_TARGET_SQL = f"""
WITH {_gauge_cte("'breaker_open'")}
SELECT t, job, {_label_sql('target')} AS target, max(value) AS value FROM ga GROUP BY ALL
"""
REPLICAS_UP_SQL = f"""
WITH {_gauge_cte("'up', 'db_reachable'")}
SELECT CASE metric WHEN 'up' THEN 'up' ELSE 'db' END AS panel, t, job, sum(value) AS value,
       CASE WHEN sum(value) < 1 THEN 'red' WHEN sum(value) < 3 THEN 'orange' ELSE 'green' END AS status
FROM ga GROUP BY ALL
"""
BREAKER_TABLE_SQL = f"""
WITH b AS (SELECT * FROM samples WHERE metric = 'breaker_open' AND NOT isnan(value)),
m AS (SELECT max(ts) AS as_of FROM b)
SELECT job, instance, {_label_sql('target')} AS target, arg_max(value, ts) AS state
FROM b, m WHERE ts BETWEEN as_of - INTERVAL 300 SECOND AND as_of GROUP BY job, instance, labels
"""
EXPIRE_SAMPLES_SQL = """
SELECT * FROM samples WHERE ts > (SELECT max(ts) FROM samples) - INTERVAL 2 DAY
"""


# ------------------------------------------------------------------ jobs over a folder of extracts

def _panel_job(panel):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return panel(read_table(spark, root, "samples"))
    job.__name__ = f"{panel.__name__}_from_extracts"
    job.__doc__ = f"{panel.__doc__ or panel.__name__} Reads the samples extract under ``root``."
    return job


select_series_from_extracts = _panel_job(select_series_panel)
counter_increase_from_extracts = _panel_job(counter_increase)
counter_rate_from_extracts = _panel_job(counter_rate)
gauge_at_from_extracts = _panel_job(gauge_at)
last_value_per_series_from_extracts = _panel_job(last_value_per_series)
request_rate_total_from_extracts = _panel_job(request_rate_total)
reroutes_5m_from_extracts = _panel_job(reroutes_5m)
open_breakers_from_extracts = _panel_job(open_breakers)
delivery_rate_by_service_from_extracts = _panel_job(delivery_rate_by_service)
error_rate_5xx_by_job_from_extracts = _panel_job(error_rate_5xx_by_job)
request_rate_by_instance_from_extracts = _panel_job(request_rate_by_instance)
event_rates_by_topic_from_extracts = _panel_job(event_rates_by_topic)
saga_compensations_5m_from_extracts = _panel_job(saga_compensations_5m)
breaker_state_by_target_from_extracts = _panel_job(breaker_state_by_target)
latency_p95_by_service_from_extracts = _panel_job(latency_p95_by_service)
breaker_table_from_extracts = _panel_job(breaker_table)
ledger_operation_rate_from_extracts = _panel_job(ledger_operation_rate)
replicas_up_from_extracts = _panel_job(replicas_up)
service_dashboard_from_extracts = _panel_job(service_dashboard)


def expire_samples_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Retention over the samples extract, published into a fresh store under the checkpoint root."""
    from outpost.session import scratch_path
    return expire_samples_job(spark, root, scratch_path(spark, "metrics"), _dt.timedelta(0))
