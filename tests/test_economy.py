"""Ledger jobs against SQL statements, a brute-force replay and worked cases."""

from __future__ import annotations

import datetime as _dt
import random

import pytest
from conftest import assert_same, duck
from pyspark.sql import functions as F

from outpost.operators.ledger import replayed_ledger
from outpost.operators.ordering import prefix_sum, sequence_number
from outpost.plans import economy as X
from outpost.sources.tables import SCHEMAS, read_table


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_set_based_ledger_jobs(spark, root):
    tx = read_table(spark, root, "resource_transactions")
    assert_same(X.dedupe_idempotent(tx), root, X.DEDUPE_IDEMPOTENT_SQL)
    assert_same(X.cost_shortfall(tx), root, X.COST_SHORTFALL_SQL)
    assert_same(X.reconcile_refunds(tx), root, X.RECONCILE_REFUNDS_SQL)
    assert_same(X.node_depletion(tx), root, X.NODE_DEPLETION_SQL)


def _labels(rows) -> dict:
    """Refunds and cancelled spends labelled one request at a time."""
    order = lambda r: (r["created_at"], r["seq"])
    first: dict = {}
    for r in sorted(rows, key=order):
        first.setdefault(r["idempotency_key"], r)
    seen, named, refunded, out = {}, set(), set(), {}

    def amounts(r) -> dict:
        total: dict = {}
        for a in r["amounts"] or []:
            total[a["resource_type"]] = total.get(a["resource_type"], 0) + (a["amount"] or 0)
        return total

    for key, r in first.items():
        if r["operation"] == "spend" and key in named:
            out[key] = "spend_cancelled"
        elif r["operation"] == "refund":
            c = r["compensates"]
            target = seen.get(c)
            if c is None:
                out[key] = "refunded"
            elif target is None or out.get(c) == "spend_cancelled":
                out[key] = "nothing_to_refund"
            elif target["operation"] != "spend" or target["player_id"] != r["player_id"] or amounts(target) != amounts(r):
                out[key] = "refund_mismatch"
            else:
                out[key] = "already_refunded" if c in refunded else "refunded"
                refunded.add(c)
            named.add(c)
        seen[key] = r
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_refund_labels_equal_a_request_by_request_replay(spark, data_root, tables):
    tx = read_table(spark, f"{data_root}/{tables}", "resource_transactions")
    got = X.reconcile_refunds(tx).collect()
    assert {r["idempotency_key"]: r["label"] for r in got} == _labels([r.asDict() for r in tx.collect()])
    assert len(got) == len({r["idempotency_key"] for r in got})


def test_refunds_worked_example(spark):
    t = _dt.datetime(2026, 11, 20)
    wood = lambda n: [("wood", n)]
    rows = [
        ("free", "p", "refund", wood(1), None),
        ("early", "q", "refund", wood(5), "s1"),
        ("s1", "p", "spend", wood(5), None),
        ("late", "p", "refund", wood(5), "s1"),
        ("s2", "p", "spend", wood(4), None),
        ("other", "q", "refund", wood(4), "s2"),
        ("wrong", "p", "refund", wood(3), "s2"),
        ("right", "p", "refund", wood(4), "s2"),
        ("again", "p", "refund", wood(4), "s2"),
        ("g1", "p", "gather", wood(4), None),
        ("gathered", "p", "refund", wood(4), "g1"),
    ]
    df = spark.createDataFrame([(i, key, player, op, None, amounts, names, None, t) for i, (key, player, op, amounts, names) in enumerate(rows)],
                               SCHEMAS["resource_transactions"])
    assert {r["idempotency_key"]: r["label"] for r in X.reconcile_refunds(df).collect()} == {
        "free": "refunded", "early": "nothing_to_refund", "s1": "spend_cancelled", "late": "nothing_to_refund",
        "other": "refund_mismatch", "wrong": "refund_mismatch", "right": "refunded", "again": "already_refunded", "gathered": "refund_mismatch"}


def test_player_activity_daily(spark, root):
    out = X.player_activity_daily(read_table(spark, root, "players"), read_table(spark, root, "player_actions"),
                                  read_table(spark, root, "resource_transactions"),
                                  read_table(spark, root, "attempts"))
    assert_same(out, root, X.PLAYER_ACTIVITY_DAILY_SQL)


def test_active_players_approx_within_two_percent(spark, root):
    got = {r["date"]: r["players"] for r in X.active_players_approx(read_table(spark, root, "player_actions"))
           .collect()}
    exact = duck(root, "SELECT CAST(timezone('UTC', started_at) AS DATE) AS d, count(DISTINCT player_id) AS n "
                       "FROM player_actions GROUP BY 1")
    assert len(got) == len(exact)
    for d, n in zip(exact["d"], exact["n"]):
        assert abs(got[d] - n) <= 0.02 * n


def _replay(rows):
    """Brute-force replay over all rows, every key remembered, no flags."""
    out = {}
    state = {}
    for r in sorted(rows, key=lambda r: (r["player_id"], r["created_at"], r["seq"])):
        st = state.setdefault(r["player_id"], {"bal": {}, "applied": set(), "spent": {}, "refunded": set()})
        bal, key, op = st["bal"], r["idempotency_key"], r["operation"]
        entries = r["amounts"] or []
        if key in st["applied"]:
            outcome = "already_applied"
        elif op == "gather":
            for e in entries:
                bal[e["resource_type"]] = bal.get(e["resource_type"], 0) + (e["amount"] or 0)
            outcome = "applied"
        elif op == "spend":
            need = {}
            for e in entries:
                need[e["resource_type"]] = need.get(e["resource_type"], 0) + (e["amount"] or 0)
            if all(bal.get(k, 0) >= v for k, v in need.items()):
                for k, v in need.items():
                    if k in bal or v != 0:
                        bal[k] = bal.get(k, 0) - v
                st["spent"][key] = need
                outcome = "applied"
            else:
                outcome = "rejected"
        elif op == "refund":
            c = r["compensates"]
            if c in st["spent"] and c not in st["refunded"]:
                for k, v in st["spent"][c].items():
                    bal[k] = bal.get(k, 0) + v
                st["refunded"].add(c)
                outcome = "applied"
            else:
                outcome = "rejected"
        else:
            outcome = "ignored"
        if outcome == "applied":
            st["applied"].add(key)
        out[r["seq"]] = (outcome, ",".join(f"{k}={bal[k]}" for k in sorted(bal)))
    return out


def test_ledger_balances_matches_brute_force(spark, root):
    tx = read_table(spark, root, "resource_transactions")
    expected = _replay([r.asDict() for r in tx.collect()])
    got = {r["seq"]: (r["outcome"], r["balances"]) for r in X.ledger_balances(tx).collect()}
    assert got == expected


def test_ledger_of_busy_players_replayed_in_segments(spark, root):
    tx = read_table(spark, root, "resource_transactions")
    expected = _replay([r.asDict() for r in tx.collect()])
    got = {r["seq"]: (r["outcome"], r["balances"]) for r in replayed_ledger(tx, segment_rows=40).collect()}
    assert got == expected


def test_segments_of_a_poor_player_with_retries_and_refunds_across_them(spark):
    # Made-up requests: stocks often run out, and keys come back long after their first use.
    draw = random.Random(4)
    start, rows = _dt.datetime(2026, 11, 20), []
    for seq in range(1500):
        operation = draw.choice(["gather", "spend", "spend", "refund", "transfer"])
        amounts = [(draw.choice(["wood", "metal", "cloth"]), draw.randrange(0, 9)) for _ in range(draw.randrange(1, 3))]
        rows.append((seq, f"k{draw.randrange(900)}", "bot" if seq % 3 else f"p{seq % 5}", operation, None, amounts,
                     f"k{draw.randrange(900)}" if operation == "refund" else None, None, start + _dt.timedelta(seconds=seq // 2)))
    tx = spark.createDataFrame(rows, SCHEMAS["resource_transactions"])
    replayed = replayed_ledger(tx, partitions=8, segment_rows=150)
    assert {r["seq"]: (r["outcome"], r["balances"]) for r in replayed.collect()} == _replay([r.asDict() for r in tx.collect()])
    assert replayed.where("player_id = 'bot'").select(F.spark_partition_id()).distinct().count() > 2


def test_ledger_worked_example(spark):
    t = _dt.datetime(2026, 11, 20)
    rows = [
        (1, "g1", "p", "gather", None, [("wood", 10), ("metal", 4)], None, None, t),
        (2, "s1", "p", "spend", None, [("wood", 5), ("metal", 2)], None, None, t + _dt.timedelta(seconds=1)),
        (3, "s1", "p", "spend", None, [("wood", 5), ("metal", 2)], None, None, t + _dt.timedelta(seconds=2)),
        (4, "s2", "p", "spend", None, [("wood", 50)], None, None, t + _dt.timedelta(seconds=3)),
        (5, "r1", "p", "refund", None, [("wood", 5), ("metal", 2)], "s1", None, t + _dt.timedelta(seconds=4)),
        (6, "r2", "p", "refund", None, [("wood", 5), ("metal", 2)], "s1", None, t + _dt.timedelta(seconds=5)),
        (7, "x1", "p", "transfer", None, [("wood", 1)], None, None, t + _dt.timedelta(seconds=6)),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["resource_transactions"])
    got = {r["seq"]: (r["outcome"], r["balances"]) for r in X.ledger_balances(df).collect()}
    assert got[1] == ("applied", "metal=4,wood=10")
    assert got[2] == ("applied", "metal=2,wood=5")
    assert got[3] == ("already_applied", "metal=2,wood=5")
    assert got[4] == ("rejected", "metal=2,wood=5")
    assert got[5] == ("applied", "metal=4,wood=10")
    assert got[6] == ("rejected", "metal=4,wood=10")
    assert got[7] == ("ignored", "metal=4,wood=10")


def test_prefix_sum_with_a_hot_key(spark):
    # One key holds most rows; the result must equal an ordinary running sum.
    rows = [("hot" if i % 10 else f"k{i % 7}", i, i % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = {r["o"]: r["s"] for r in prefix_sum(df, ["k"], ["o"], "v", "s", partitions=16).collect()}
    run, expected = {}, {}
    for k, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        run[k] = run.get(k, 0) + v
        expected[o] = run[k]
    assert got == expected
    nums = sequence_number(df, ["k"], ["o"], "n", partitions=16).where("k = 'hot'").collect()
    assert sorted(r["n"] for r in nums) == list(range(1, len(nums) + 1))


def test_previous_value_with_a_hot_key(spark):
    from outpost.operators.ordering import previous_value
    # One key holds most rows, spread over many buckets; the result must equal an ordinary lag.
    rows = [("hot" if i % 10 else f"k{i % 7}", i, i * 3) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = {r["o"]: r["p"] for r in previous_value(df, ["k"], ["o"], "v", "p", partitions=16).collect()}
    last, expected = {}, {}
    for k, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[o] = last.get(k)
        last[k] = v
    assert got == expected


def test_hot_key_spreads_over_buckets(spark):
    from outpost.operators.ordering import with_order_buckets
    df = spark.createDataFrame([("hot", i) for i in range(2000)], "k string, o long")
    sizes = [r[1] for r in with_order_buckets(df, "o", 16).groupBy("_bucket").count().collect()]
    assert len(sizes) == 16 and max(sizes) <= 2 * 2000 / 16
