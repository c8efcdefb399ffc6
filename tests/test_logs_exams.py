"""Log panels and exam jobs against their SQL statements and worked cases."""

from __future__ import annotations

import datetime as _dt

import pytest
from conftest import assert_same
from outpost.plans import logs as L
from outpost.sources.tables import SCHEMAS, read_table


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_log_panels(spark, root):
    logs = read_table(spark, root, "logs")
    assert_same(L.label_logs(logs), root, L.LABEL_LOGS_SQL)
    assert_same(L.select_logs(logs), root, L.SELECT_LOGS_SQL)
    assert_same(L.filter_json_logs(logs), root, L.FILTER_JSON_LOGS_SQL)
    assert_same(L.tail_logs(logs, _dt.datetime(2026, 11, 22), 100), root, L.TAIL_LOGS_SQL)


def test_filter_json_logs_cases(spark):
    t = _dt.datetime(2026, 11, 20)
    lines = ['{"level": "ERROR", "event": "x"}', '{"level": "error"}', '{"level": "WARN"}',
             '{"level": "Warning"', 'plain ERROR text', '["ERROR"]', '{"level": 3}']
    df = spark.createDataFrame([(t, "s", "/c", x) for x in lines], SCHEMAS["logs"])
    out = L.filter_json_logs(df).collect()
    assert [(r["level"], r["container"]) for r in out] == [("ERROR", "c")]
