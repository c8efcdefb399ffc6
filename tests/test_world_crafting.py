"""World, bases, crafting, coordination, XP and item jobs on small hand-built rows."""

from __future__ import annotations

import datetime as _dt

import pytest

from outpost.plans import bases as B
from outpost.plans import coordination as K
from outpost.plans import crafting as CR
from outpost.plans import economy as X
from outpost.plans import warehouse as W
from outpost.plans import world as WO
from outpost.sources.documents import ZOMBIE_TYPE, scan_documents
from outpost.sources.store import TableStore
from outpost.sources.tables import SCHEMAS

T = _dt.datetime(2026, 11, 20, 12, 0, 0)


def _s(seconds: float) -> _dt.datetime:
    return T + _dt.timedelta(seconds=seconds)


@pytest.fixture
def world(spark):
    zones = spark.createDataFrame([(1, "zone-1", "Docks", True), (2, "zone-2", "Mall", False)],
                                  "id int, zone_name string, name string, unlocked boolean")
    rooms = spark.createDataFrame([
        (10, "room-a", "Room A", "shelter", "wood", 1, ["room-b"]),
        (11, "room-b", "Room B", "store", None, 1, ["room-a", "room-c"]),
        (12, "room-c", "Room C", "lab", "metal", 2, None),
        (13, "room-x", "Orphan", "lab", None, 99, [])],
        "id int, room_name string, full_room_name string, type string, resource_type string, "
        "zone_record_id int, neighbours array<string>")
    spawns = spark.createDataFrame([(100, 10), (101, 10), (102, 12)], "id int, room_record_id int")
    return zones, rooms, spawns


def test_dim_room_and_catalogue(spark, world):
    zones, rooms, spawns = world
    dim = {r["room_name"]: r for r in W.build_dim_room(rooms, zones, spawns).collect()}
    assert set(dim) == {"room-a", "room-b", "room-c"}
    assert (dim["room-a"]["spawn_points"], dim["room-b"]["spawn_points"]) == (2, 0)
    cat = {r["room_name"]: r for r in WO.world_catalog(zones, rooms, spawns, unlocked_only=True).collect()}
    assert set(cat) == {"room-a", "room-b"}
    assert cat["room-b"]["neighbours"] == ["room-a", "room-c"] and cat["room-a"]["spawn_points"] == ["100", "101"]


def test_claimable_rooms_rerun_adds_nothing(spark, world, tmp_path):
    zones, rooms, _ = world
    store = TableStore(spark, str(tmp_path))
    first = WO.seed_claimable_rooms(store, zones, rooms, T).collect()
    second = WO.seed_claimable_rooms(store, zones, rooms, T).collect()
    assert first == second and first[0]["room_list"] == "room-a, room-b"


@pytest.fixture
def base_rows(spark):
    """Made-up bases: one with everything, one with a single room, one with nothing."""
    bases = spark.createDataFrame([("full", "alert", _s(90), T), ("bare", None, None, T), ("empty", "bored", None, _s(1))],
                                  "player_id string, kiki_mood string, kiki_cooldown_until timestamp, created_at timestamp")
    rooms = spark.createDataFrame([("full", f"cell-{i}", i, T) for i in range(4)] + [("bare", "attic", None, T)],
                                  "player_id string, room_id string, barricade_level int, claimed_at timestamp")
    fac = spark.createDataFrame([("full", "forge", 5), ("full", "well", 8)], "player_id string, facility_type string, level int")
    dec = spark.createDataFrame([(f"lamp-{i}", "full", "lamp", None, 10 * i, T) for i in range(3)],
                                "decoration_id string, player_id string, item_id string, room_id string, "
                                "morale_bonus int, placed_at timestamp")
    return bases, rooms, fac, dec


def test_base_snapshot_measures(spark, base_rows):
    measures = ["rooms_claimed", "barricade_levels", "facility_levels", "decorations", "morale_bonus"]
    rows = {r["player_id"]: tuple(r[m] for m in measures) for r in W.build_fact_base_snapshot(*base_rows).collect()}
    assert rows == {"full": (4, 6, 13, 3, 30), "bare": (1, 0, 0, 0, 0), "empty": (0, 0, 0, 0, 0)}


def test_base_profile_and_seed(spark, base_rows, tmp_path):
    prof = {r["player_id"]: r for r in B.base_profile(*base_rows).collect()}
    assert prof["full"]["morale"] == 30 and len(prof["full"]["rooms"]) == 4 and prof["empty"]["rooms"] == []
    store = TableStore(spark, str(tmp_path))
    for _ in range(2):
        B.seed_base_data(store, *base_rows)
    assert store.read("bases").count() == 3 and store.read("base_rooms").count() == 5


def test_base_snapshot_keeps_other_days(spark, base_rows, tmp_path):
    for day in (2, 9):
        out = B.load_fact_base_snapshot(spark, *base_rows, _dt.date(2026, 3, day), str(tmp_path))
    assert {r[0] for r in out.select("snapshot_date_key").distinct().collect()} == {20260302, 20260309}


RECIPES = ("recipe_id string, name string, output string, unlock_type string, unlock_min_level int, unlock_exam_id string, "
           "unlock_zone_id string, unlock_resource_type string, created_at timestamp")


@pytest.fixture
def recipes(spark):
    """A made-up recipe for each kind of gate, named after it."""
    gates = {"open": {}, "blank": {"unlock_type": ""}, "levelled": {"unlock_type": "playerLevel", "unlock_min_level": 12},
             "taught": {"unlock_type": "examPassed", "unlock_exam_id": "31"}, "far": {"unlock_type": "zoneUnlocked", "unlock_zone_id": "zone-8"},
             "rare": {"unlock_type": "resourceDiscovered", "unlock_resource_type": "amber"}}
    rec = spark.createDataFrame([{"recipe_id": k, "name": k, "output": f"{k}-item", "created_at": T, **gate} for k, gate in gates.items()], RECIPES)
    ing = spark.createDataFrame([("open", "glass", 7, 2), ("open", "sand", 20, 1), ("levelled", "sand", 9, 1)],
                                "recipe_id string, resource_type string, amount int, position int")
    return rec, ing


def test_dim_recipe_text(spark, recipes):
    out = {r["recipe_id"]: (r["unlock_type"], r["ingredients"]) for r in W.build_dim_recipe(*recipes).collect()}
    assert out["open"] == ("none", "sand x20, glass x7") and out["blank"] == ("none", "") and out["far"] == ("zoneUnlocked", "")


def _eligible(spark, recipes, level: int):
    of = lambda rows, columns: spark.createDataFrame(rows, columns)
    out = CR.recipe_eligibility(of([("ann", level)], "player_id string, level int"), *recipes, of([("ann", 31)], "player_id string, exam_id int"),
                                of([("bob", "zone-8")], "player_id string, zone_id string"), of([("ann", "amber")], "player_id string, resource_type string"),
                                of([("ann", "sand", 15)], "player_id string, resource_type string, quantity int"))
    return {r["recipe_id"]: r for r in out.collect()}


def test_recipe_eligibility(spark, recipes):
    low, high = _eligible(spark, recipes, 11), _eligible(spark, recipes, 12)
    assert {k for k, r in low.items() if not r["unlocked"]} == {"levelled", "far"} and low["levelled"]["unmet_condition"] == "level 11 below 12"
    assert {k for k, r in high.items() if not r["unlocked"]} == {"far"} and high["levelled"]["can_craft"]
    assert high["open"]["missing_materials"] == "glass=7,sand=5" and not high["open"]["can_craft"]


def test_every_recipe_of_a_large_catalogue(spark, recipes):
    many = spark.range(20_000).selectExpr("string(id) AS recipe_id", "'x' AS name", "'x' AS output", "string(null) AS unlock_type", "int(null) AS unlock_min_level",
                                          "string(null) AS unlock_exam_id", "string(null) AS unlock_zone_id", "string(null) AS unlock_resource_type", "timestamp(null) AS created_at")
    assert len(_eligible(spark, (many, recipes[1]), 1)) == 20_000


def test_recipe_eligibility_broadcasts_no_player_data(spark, recipes):
    facts = [spark.createDataFrame([("ann", "x")], f"player_id string, {c} string") for c in ("exam_id", "zone_id", "resource_type")]
    out = CR.recipe_eligibility(spark.createDataFrame([("ann", 1)], "player_id string, level int"), *recipes, *facts, facts[2].selectExpr("*", "1 AS quantity"))
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [player_id" in plan and "BroadcastHashJoin [player_id" not in plan


def test_new_unlocks(spark, recipes):
    env = spark.createDataFrame([
        ("a", "exam.passed", "exams", _s(9), '{"playerId": "ann", "examId": 31}'),
        ("b", "exam.passed", "exams", _s(3), '{"playerId": "ann", "examId": 31}'),
        ("c", "zone.unlocked", "world", T, '{"zoneId": "zone-8", "roomsAdded": ["pier", "dock"]}'),
        ("d", "exam.passed", "exams", T, None)], SCHEMAS["envelopes"])
    held = spark.createDataFrame([("bob", "taught")], "player_id string, recipe_id string")
    claim = spark.createDataFrame([("dock",)], "room_id string")
    out = {(r["kind"], r["player_id"], r["item_id"], r["unlocked_at"]) for r in CR.new_unlocks(env, recipes[0], held, claim).collect()}
    assert out == {("recipe", "ann", "taught", _s(3)), ("room", None, "pier", T)}


def test_transactions(spark):
    log = spark.createDataFrame([
        ("t1", "a", "commit", "ack", T, _s(1)), ("t1", "b", "commit", "ack", T, _s(2)),
        ("t2", "a", "commit", "ack", T, _s(1)), ("t2", "b", "commit", None, T, _s(45)),
        ("t3", "a", "commit", None, T, _s(1)), ("t3", "b", None, None, T, None),
        ("t4", "a", "abort", "ack", T, _s(1))],
        "tx_id string, participant string, vote string, ack string, created_at timestamp, voted_at timestamp")
    out = {r["tx_id"]: r for r in K.transaction_outcomes(log, _s(60)).collect()}
    assert out["t1"]["decision"] == "commit" and not out["t1"]["unacknowledged"]
    assert out["t2"]["decision"] == "abort" and out["t2"]["unacknowledged"]
    assert out["t3"]["undecided"] and out["t3"]["decision"] == "abort"
    assert out["t4"]["decision"] == "abort"
    early = {r["tx_id"]: r for r in K.transaction_outcomes(log, _s(10)).collect()}
    assert early["t3"]["decision"] is None and not early["t3"]["undecided"]
    vetoed = K.transaction_outcomes(log.where("tx_id = 't4'").union(log.where("tx_id = 't3'").selectExpr("'t4'", "*").drop("tx_id")), _s(10)).first()
    assert vetoed["decision"] == "abort" and not vetoed["undecided"]


def test_sagas(spark):
    log = spark.createDataFrame([
        ("s1", "buy", "reserve", 1, "completed", _s(1)), ("s1", "buy", "pay", 2, "completed", _s(2)),
        ("s2", "buy", "reserve", 1, "completed", _s(1)), ("s2", "buy", "pay", 2, "completed", _s(2)),
        ("s2", "buy", "ship", 3, "failed", _s(3)), ("s2", "buy", "pay", 2, "compensated", _s(4)),
        ("s2", "buy", "reserve", 1, "compensated", _s(5)),
        ("s3", "buy", "reserve", 1, "completed", _s(1)), ("s3", "buy", "pay", 2, "completed", _s(2)),
        ("s3", "buy", "ship", 3, "failed", _s(3)), ("s3", "buy", "reserve", 1, "compensated", _s(4)),
        ("s4", "buy", "reserve", 1, "compensated", _s(4)), ("s4", "buy", "pay", 2, "compensated", _s(5)),
        ("s4", "buy", "ship", 3, "failed", _s(3))],
        "saga_id string, saga string, step string, position int, state string, ts timestamp")
    out = {r["saga_id"]: r for r in K.saga_outcomes(log).collect()}
    assert out["s1"]["state"] == "completed"
    assert out["s2"]["state"] == "compensated" and out["s2"]["out_of_order"] == 0
    assert out["s3"]["state"] == "compensation_missing" and out["s3"]["missing_compensations"] == 1
    assert out["s4"]["out_of_order"] == 1


def test_xp_and_items(spark):
    ev = spark.createDataFrame([(1, T, "p", 300, "exam"), (2, _s(1), "p", 150, "craft"),
                                (3, _s(2), "q", 10, "trade")], "seq long, ts timestamp, player_id string, "
                                                                 "xp_delta int, reason string")
    out = {r["seq"]: r for r in X.xp_progression(ev).collect()}
    assert (out[1]["xp"], out[1]["level"], out[1]["level_up"]) == (300, 1, False)
    assert (out[2]["xp"], out[2]["level"], out[2]["level_up"]) == (450, 2, True)
    actions = spark.createDataFrame([("a1", "s", "p", 2, None, 1, 61, T, T), ("a2", "s", "p", 2, None, 2, 61, T, T),
                                     ("a3", "s", "p", 2, None, 1, -5, T, T)], SCHEMAS["player_actions"])
    env = spark.createDataFrame([
        ("m1", "craft.completed", "crafting", T, '{"playerId": "p", "recipeId": "r", "item": "kit"}'),
        ("m2", "trade.completed", "players", T, '{"tradeId": "t", "fromPlayerId": "p", "toPlayerId": "q", "items": 2}'),
        ("m2", "trade.completed", "players", _s(9), '{"tradeId": "t", "fromPlayerId": "p", "toPlayerId": "q", '
                                                   '"items": 2}')], SCHEMAS["envelopes"])
    got = {(r["player_id"], r["item"]): r["quantity"] for r in X.item_holdings(actions, env).collect()}
    assert got == {("p", "salvage"): 2, ("p", "kit"): 1, ("p", "trade_goods"): -2, ("q", "trade_goods"): 2}


def test_available_balances(spark):
    bal = spark.createDataFrame([("p", "wood", 10)], "player_id string, resource_type string, quantity long")
    holds = spark.createDataFrame([("t1", "p", "prepared", "wood", 3, _s(-30)), ("t2", "p", "prepared", "wood", 4,
                                                                                  _s(-90)),
                                   ("t3", "p", "committed", "wood", 5, _s(-10))],
                                  "tx_id string, player_id string, state string, resource_type string, amount int, "
                                  "created_at timestamp")
    row = X.available_balances(bal, holds, T).first()
    assert (row["balance"], row["held"], row["available"]) == (10, 3, 7)


def test_documents_default_curable(spark, tmp_path):
    path = tmp_path / "types.json"
    path.write_text('{"_id": "z1", "name": "Walker", "baseHealth": 100, "curable": true}\n'
                    '{"_id": "z2", "name": "Runner", "baseHealth": 80}\n'
                    'not a document\n')
    docs = scan_documents(spark, str(path), ZOMBIE_TYPE)
    out = {r["zombie_type_id"]: r["curable"] for r in W.build_dim_zombie_type(docs).collect()}
    assert out["z1"] is True and out["z2"] is False and None in out


def test_document_timestamps_are_instants(spark, tmp_path):
    from outpost.sources.documents import ZOMBIE_INSTANCE
    path = tmp_path / "instances.json"
    path.write_text('{"_id": "i1", "typeId": "z1", "createdAt": "2026-11-20T12:00:00.000000+02:00"}\n'
                    '{"_id": "i2", "typeId": "z1", "createdAt": "2026-11-20T10:00:00.000000Z"}\n')
    rows = {r["_id"]: r["createdAt"] for r in scan_documents(spark, str(path), ZOMBIE_INSTANCE).collect()}
    assert rows["i1"] == rows["i2"] == T.replace(hour=10)


def test_xp_of_events_at_one_time_ends_at_the_last_total(spark):
    players = spark.createDataFrame([("ann",)], "id string")
    for ids in ("ab", "cd", "ef", "gh"):
        env = spark.createDataFrame([(m, "player.levelled-up", "players", T, f'{{"playerId": "ann", "xp": {xp}}}') for m, xp in zip(ids, (200, 400))], SCHEMAS["envelopes"])
        rows = X.xp_progression(X.xp_events_from_envelopes(players, env)).collect()
        assert {r["xp"] for r in rows} == {200, 400}
