"""Retention, hot keys, question quality, incidents, latency and the daily resource flow."""

from __future__ import annotations

import datetime as _dt
import json
from collections import Counter

import pytest
from conftest import assert_same, spark_rows
from pyspark.sql import functions as F

from outpost.plans import activity, economy, metric_history, reports
from outpost.sources.store import TableStore
from outpost.sources.tables import SCHEMAS, read_table


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_stock_of_the_last_day_is_what_players_hold(spark, root):
    requests = read_table(spark, root, "resource_transactions")
    last: dict[str, tuple] = {}
    order = {r["seq"]: (r["created_at"], r["seq"]) for r in requests.select("seq", "created_at").collect()}
    for r in economy.ledger_balances(requests).collect():
        if r["player_id"] not in last or order[r["seq"]] >= last[r["player_id"]][0]:
            last[r["player_id"]] = order[r["seq"]], r["balances"]
    held: dict[str, int] = {}
    for _, text in last.values():
        for entry in filter(None, text.split(",")):
            resource, n = entry.rsplit("=", 1)
            held[resource] = held.get(resource, 0) + int(n)
    flow = economy.resource_flow_daily(requests).collect()
    assert min(r["stock"] for r in flow) >= 0
    newest = {r["resource_type"]: r["stock"] for r in sorted(flow, key=lambda r: r["date"])}
    assert {k: v for k, v in newest.items() if v} == {k: v for k, v in held.items() if v}


def test_a_refund_returns_what_its_spend_took(spark):
    day = lambda d: _dt.datetime(2026, 11, d, 12)
    row = lambda seq, op, n, d, compensates=None: (seq, f"k{seq}", "p", op, None, [("wood", n)], compensates, None, day(d))
    requests = [row(1, "gather", 10, 16), row(2, "spend", 4, 16), row(3, "spend", 7, 17), row(4, "refund", 1, 18, "k2"), row(5, "refund", 4, 18, "k3")]
    flow = economy.resource_flow_daily(spark.createDataFrame(requests, SCHEMAS["resource_transactions"]))
    assert spark_rows(flow) == [("2026-11-16", "wood", 10, 4, 0, 6), ("2026-11-18", "wood", 0, 0, 4, 10)]


def test_slots_are_inserted_once(spark, small, tmp_path):
    first = reports.backfill_exam_slots_job(spark, small, str(tmp_path))
    assert_same(first, small, reports.BACKFILL_EXAM_SLOTS_SQL)
    assert reports.backfill_exam_slots_job(spark, small, str(tmp_path)).isEmpty()


def test_peak_busy_players_equals_a_walk_over_all_moments(spark, root):
    actions = read_table(spark, root, "player_actions")
    runs, hour = {}, 3_600_000_000
    for r in actions.select("player_id", F.unix_micros("started_at").alias("t"), "duration_seconds").where("duration_seconds > 0").collect():
        runs.setdefault(r.player_id, []).append((r.t, r.t + r.duration_seconds * 1_000_000))
    changes = Counter()
    for own in runs.values():
        until = None
        for a, b in sorted(own):
            if until is None or a > until:
                changes[a] += 1
                changes[until] -= until is not None
                until = b
            elif b > until:
                until = b
        changes[until] -= 1
    del changes[None]
    for h in range(min(changes) // hour, max(changes) // hour + 1):
        changes[h * hour] += 0
    moments, busy, expected = sorted(changes), 0, {}
    for t, following in zip(moments, [*moments[1:], moments[-1]]):
        busy += changes[t]
        peak, at, spent = expected.get(t // hour, (0, 0, 0))
        expected[t // hour] = (*((busy, t) if busy > peak else (peak, at)), spent + busy * (following - t))
    got = activity.peak_busy_players(actions).select(F.unix_micros("hour"), "peak", F.unix_micros("peak_at"), "busy_seconds").collect()
    assert sorted(map(tuple, got)) == [(h * hour, peak, at, spent / 1e6) for h, (peak, at, spent) in sorted(expected.items()) if peak]


def test_metric_history_takes_late_samples_and_outlives_the_raw_ones(spark, tmp_path):
    start, store = _dt.datetime(2026, 11, 20, 9), TableStore(spark, str(tmp_path))
    at = lambda *samples: spark.createDataFrame([("hits_total", "web", "w:1", "", start + _dt.timedelta(minutes=m), float(v)) for m, v in samples], SCHEMAS["samples"])
    growth = lambda: [r.growth for r in metric_history.metric_history(store.read(metric_history.TABLE)).orderBy("hour").collect()]
    metric_history.record_hours(store, at((10, 5), (50, 9), (70, 12)))
    assert growth() == [4, 3]
    # A restart that shows only in a late sample, then an hour of which one sample is left.
    metric_history.record_hours(store, at((10, 5), (30, 2), (50, 9), (70, 12), (80, 2)))
    assert growth() == [9, 5]
    metric_history.record_hours(store, at((50, 9), (70, 12), (80, 2), (130, 6)), complete_from=start + _dt.timedelta(minutes=40))
    assert growth() == [9, 5, 4]
