"""Trades settled in rounds against settling them one by one."""

from __future__ import annotations

import datetime as _dt
import json
import random

import pytest

from outpost.plans import economy, trades
from outpost.session import scratch_path
from outpost.sources.store import TableStore
from outpost.sources.tables import read_table


def _one_by_one(rows: list[tuple], stocks: dict) -> dict:
    """Statuses by trade; ``stocks`` is left as the last trade leaves it."""
    status = {}
    for trade, giver, taker, items, _ in sorted(rows, key=lambda r: (r[4], r[0])):
        able = stocks.get((giver, "wood"), 0) >= items and stocks.get((taker, "metal"), 0) >= items
        status[trade] = "completed" if able else "rejected"
        if able:
            for player, resource, n in ((giver, "wood", -items), (taker, "wood", items), (taker, "metal", -items), (giver, "metal", items)):
                stocks[player, resource] = stocks.get((player, resource), 0) + n
    return status


def _settled(spark, rows: list[tuple], stocks: dict) -> tuple[dict, dict]:
    announced = spark.createDataFrame(rows, "trade_id string, from_player_id string, to_player_id string, items long, published_at timestamp")
    opening = spark.createDataFrame([(*k, v) for k, v in stocks.items()], "player_id string, resource string, balance long")
    outcome, left = trades.settle_trades(announced, opening)
    return {r.trade_id: r.status for r in outcome.collect()}, {(r.player_id, r.resource): r.balance for r in left.collect()}


def test_poor_players_around_one_who_trades_with_everybody(spark):
    draw = random.Random(1)
    start = _dt.datetime(2026, 11, 20)
    players = ["hub", *"abcdefgh"]
    stocks = {(p, r): draw.randint(0, 12) for p in players for r in ("wood", "metal", "stone")}
    rows = []
    for i in range(90):
        pair = ["hub", draw.choice(players)] if i % 2 else draw.choices(players, k=2)
        draw.shuffle(pair)
        rows.append((f"t{i:03}", *pair, draw.randint(1, 8), start + _dt.timedelta(seconds=draw.randint(0, 150))))
    status, left = _settled(spark, rows, stocks)
    opening = dict(stocks)
    assert status == _one_by_one(rows, stocks) and set(status.values()) == {"completed", "rejected"}
    assert left == stocks and min(left.values()) >= 0
    for resource in ("wood", "metal", "stone"):
        assert sum(n for (_, r), n in left.items() if r == resource) == sum(n for (_, r), n in opening.items() if r == resource)


def test_no_trades_leave_stocks_as_they_are(spark):
    assert _settled(spark, [], {("a", "wood"): 3}) == ({}, {("a", "wood"): 3})


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_announced_trades_equal_settling_them_one_by_one(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    announced: dict = {}
    for e in sorted(read_table(spark, root, "envelopes").collect(), key=lambda e: (e.published_at, e.message_id)):
        if e.topic.lower() == "trade.completed":
            try:
                p = json.loads(e.payload or "null")
                row = (p["tradeId"], p["fromPlayerId"], p["toPlayerId"], p["items"], e.published_at)
            except (ValueError, KeyError, TypeError):
                continue
            if None not in row and isinstance(row[3], int) and row[3] > 0:
                announced.setdefault(row[0], row)
    stocks = {(r.player_id, r.resource): r.balance for r in economy.gathered_stock(economy.first_requests(read_table(spark, root, "resource_transactions"))).collect()}
    store = scratch_path(spark, "store")
    got = {r.trade_id: r.status for r in trades.settle_trades_job(spark, root, store).collect()}
    assert got == _one_by_one(list(announced.values()), stocks)
    assert {(r.player_id, r.resource): r.balance for r in TableStore(spark, store).read(trades.STOCKS_TABLE).collect()} == stocks
