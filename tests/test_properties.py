"""Property checks: upserts never delete and are idempotent, ledger balances stay non-negative
and replays change nothing, and a node joining the ring only takes keys."""

from __future__ import annotations

import datetime as _dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from outpost.operators.merge import upsert
from outpost.plans import economy as X
from outpost.plans import sharding as H
from outpost.sources.store import TableStore
from outpost.sources.tables import SCHEMAS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T = _dt.datetime(2026, 11, 20)

keys = st.sampled_from(["a", "b", "c", "d", "e"])
batches = st.lists(st.lists(st.tuples(keys, st.integers(0, 9)), min_size=0, max_size=6), min_size=1, max_size=3)


@SETTINGS
@given(batches)
def test_upsert_never_deletes_and_is_idempotent(spark, tmp_path_factory, loads):
    store = TableStore(spark, str(tmp_path_factory.mktemp("store")))
    seen: dict[str, int] = {}
    for rows in loads:
        df = spark.createDataFrame(rows, "k string, v int")
        upsert(store, "t", df, ["k"])
        for k, v in rows:
            seen.setdefault(k, v)
        table = store.read("t")
        if table is not None:
            held = {r["k"] for r in table.collect()}
            assert set(seen) <= held
    before = store.read("t")
    if before is not None:
        snapshot = sorted((r["k"], r["v"]) for r in before.collect())
        upsert(store, "t", before.drop("loaded_at"), ["k"])
        assert sorted((r["k"], r["v"]) for r in store.read("t").collect()) == snapshot


ops = st.lists(st.tuples(st.sampled_from(["gather", "spend", "refund", "spend"]),
                         st.sampled_from(["k1", "k2", "k3", "k4"]),
                         st.lists(st.tuples(st.sampled_from(["wood", "metal"]), st.integers(0, 6)), max_size=2)),
               min_size=1, max_size=12)


@SETTINGS
@given(ops)
def test_ledger_balances_stay_non_negative_and_replays_change_nothing(spark, rows):
    data = []
    for i, (op, key, amounts) in enumerate(rows):
        comp = "k1" if op == "refund" else None
        data.append((i, f"{op}-{key}", "p", op, None, amounts, comp, None, T + _dt.timedelta(seconds=i)))
    df = spark.createDataFrame(data, SCHEMAS["resource_transactions"])
    out = sorted(X.ledger_balances(df).collect(), key=lambda r: r["seq"])
    prev = ""
    for r in out:
        qty = [int(kv.split("=")[1]) for kv in r["balances"].split(",") if kv]
        assert all(q >= 0 for q in qty)
        if r["outcome"] in ("already_applied", "rejected", "ignored"):
            assert r["balances"] == prev
        prev = r["balances"]


@SETTINGS
@given(st.lists(st.text(min_size=1, max_size=12), min_size=1, max_size=40, unique=True))
def test_joining_node_only_takes_keys(spark, names):
    keys = spark.createDataFrame([(f"player:{n}",) for n in names], "shard_key string")
    rows = H.shard_rebalance(keys, spark).where("scheme = 'ring' AND old_node <> new_node").collect()
    assert all(r["new_node"] == "cache-d:6379" for r in rows)
