"""Player bases: nested profiles, daily snapshots and one-time seeding.

Inputs: ``bases(player_id, kiki_mood, kiki_cooldown_until, created_at)``,
``base_rooms(player_id, room_id, barricade_level, claimed_at)``,
``facilities(player_id, facility_type, level)`` and
``decorations(decoration_id, player_id, item_id, room_id, morale_bonus, placed_at)``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpost.operators.merge import insert_with_children, load_if_empty
from outpost.plans import warehouse as W
from outpost.sources.store import TableStore


def base_profile(bases: DataFrame, base_rooms: DataFrame, facilities: DataFrame,
                 decorations: DataFrame) -> DataFrame:
    """One nested row per base: rooms, facilities and decorations as sorted arrays, and total morale.

    Each child table is grouped on its own (one shuffle each) and joined by
    base; a base's children are its own rows, so no group spans players.
    Defense and storage figures are not derived: their formulas are not given.
    """
    rooms = base_rooms.groupBy("player_id").agg(F.sort_array(F.collect_list(
        F.struct("room_id", "barricade_level", "claimed_at"))).alias("rooms"))
    fac = facilities.groupBy("player_id").agg(F.sort_array(F.collect_list(
        F.struct("facility_type", "level"))).alias("facilities"))
    dec = decorations.groupBy("player_id").agg(
        F.sort_array(F.collect_list(F.struct("decoration_id", "item_id", "room_id", "morale_bonus"))).alias(
            "decorations"),
        F.sum("morale_bonus").alias("morale"))
    out = bases.select("player_id", "kiki_mood", "created_at") \
        .join(rooms, "player_id", "left").join(fac, "player_id", "left").join(dec, "player_id", "left")
    return out.select("player_id", "kiki_mood", "created_at",
                      F.coalesce("rooms", F.array()).alias("rooms"),
                      F.coalesce("facilities", F.array()).alias("facilities"),
                      F.coalesce("decorations", F.array()).alias("decorations"),
                      F.coalesce("morale", F.lit(0)).cast("int").alias("morale"))


def load_fact_base_snapshot(spark: SparkSession, bases: DataFrame, base_rooms: DataFrame, facilities: DataFrame,
                            decorations: DataFrame, as_of: _dt.date, warehouse: str) -> DataFrame:
    """Upsert today's base snapshot into fact_base_snapshot; earlier days stay."""
    rows = W.build_fact_base_snapshot(bases, base_rooms, facilities, decorations)
    return W.load_snapshot(TableStore(spark, warehouse), "fact_base_snapshot", rows, ["player_id"], as_of)


def seed_base_data(store: TableStore, bases: DataFrame, base_rooms: DataFrame, facilities: DataFrame,
                   decorations: DataFrame) -> dict[str, DataFrame]:
    """Seed bases with their children once.

    When the base table already holds rows nothing is loaded. Otherwise new
    bases are inserted and children are added only for the bases this call
    inserted.
    """
    current = store.read("bases")
    if current is not None and not current.isEmpty():
        return {"bases": current.limit(0)}
    return insert_with_children(store, "bases", bases, ["player_id"], {
        "base_rooms": (base_rooms, ["player_id", "room_id"]),
        "facilities": (facilities, ["player_id", "facility_type"]),
        "decorations": (decorations, ["decoration_id"]),
    })


def seed_once(store: TableStore, table: str, rows: DataFrame) -> bool:
    """Load a seed table only when it is empty (True when it loaded)."""
    return load_if_empty(store, table, rows)
