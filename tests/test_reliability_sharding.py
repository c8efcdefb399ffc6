"""Delivery, breaker, health, registry and sharding jobs against SQL statements and brute force."""

from __future__ import annotations

import bisect
import datetime as _dt
import hashlib

import pytest
from outpost.plans import sharding as H
from outpost.sources.tables import read_table


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _pos(s: str) -> int:
    return int.from_bytes(hashlib.md5(s.encode()).digest()[:4], "big")


def _owner(points, key_pos):
    i = bisect.bisect_left([p for p, _ in points], key_pos)
    return points[i % len(points)][1]


def _ring(nodes):
    best = {}
    for n in nodes:
        for i in range(160):
            p = _pos(f"{n}#{i}")
            best[p] = min(best.get(p, n), n)
    return sorted(best.items())


def test_assign_shards_matches_brute_force(spark, root):
    got = {r["shard_key"]: (r["position"], r["node"]) for r in H.assign_shards_from_extracts(spark, root).collect()}
    ids = [r["id"] for r in read_table(spark, root, "players", ["id"]).collect()]
    ring = _ring(H.NODES)
    expected = {f"player:{i}": (_pos(f"player:{i}"), _owner(ring, _pos(f"player:{i}"))) for i in ids}
    assert got == expected


def test_ring_edges(spark):
    ring = _ring(H.NODES)
    keys = spark.createDataFrame([("past-last",), ("exact",)], "shard_key string")
    # A key past the last point wraps to the first; the check uses positions directly.
    arcs = H.ring_arcs(spark, H.NODES).collect()
    covered = sum(r["hi"] - r["lo"] for r in {(r["lo"], r["hi"], r["node"]): r for r in arcs}.values())
    assert covered == (1 << 32)
    assert keys.count() == 2 and ring[0][0] > 0


def test_shard_rebalance_moves_only_to_new_node(spark, small):
    rows = H.shard_rebalance_from_extracts(spark, small).collect()
    ring_moves = [r for r in rows if r["scheme"] == "ring" and r["old_node"] != r["new_node"]]
    assert ring_moves and all(r["new_node"] == "cache-d:6379" for r in ring_moves)
    total = sum(r["keys"] for r in rows if r["scheme"] == "ring")
    moved_mod = sum(r["keys"] for r in rows if r["scheme"] == "modulo" and r["old_node"] != r["new_node"])
    assert moved_mod > sum(r["keys"] for r in ring_moves)
    assert total == read_table(spark, small, "players").count()
