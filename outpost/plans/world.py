"""World catalogue: zones, rooms, neighbours and spawn points, and claimable-room seeding.

Inputs: ``zones(id, zone_name, name, unlocked)``, ``rooms(id, room_name,
full_room_name, type, resource_type, zone_record_id, neighbours)`` with
``neighbours`` the names of directly adjacent rooms, and
``spawn_points(id, room_record_id)``. The world is small next to the
player tables, but every step is still a plain join or aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpost.operators.merge import insert_if_absent
from outpost.sources.store import TableStore


def world_catalog(zones: DataFrame, rooms: DataFrame, spawn_points: DataFrame, zone: str | None = None,
                  unlocked_only: bool = False) -> DataFrame:
    """One row per room with its zone, sorted direct neighbours, resource and sorted spawn points."""
    z = zones.select(F.col("id").alias("zone_record_id"), "zone_name", F.col("name").alias("zone_title"),
                     F.col("unlocked").alias("zone_unlocked"))
    if zone is not None:
        z = z.where(F.col("zone_name") == F.lit(zone))
    if unlocked_only:
        z = z.where(F.col("zone_unlocked"))
    spawns = spawn_points.select(F.col("room_record_id").alias("rid"), F.col("id").cast("string").alias("sid")) \
        .groupBy(F.col("rid").alias("id")).agg(F.sort_array(F.collect_list("sid")).alias("spawn_points"))
    out = rooms.join(z, "zone_record_id", "inner").join(spawns, "id", "left")
    return out.select("zone_name", "zone_title", "zone_unlocked", "room_name", "full_room_name",
                      F.col("type").alias("room_type"), "resource_type",
                      F.sort_array(F.coalesce("neighbours", F.array().cast("array<string>"))).alias("neighbours"),
                      F.coalesce("spawn_points", F.array().cast("array<string>")).alias("spawn_points"))


def claimable_rooms(zones: DataFrame, rooms: DataFrame, unlocked_at: _dt.datetime) -> DataFrame:
    """Rooms of unlocked zones as claimable rows ``(room_id, zone_id, unlocked_at)``."""
    open_zones = zones.where(F.col("unlocked")).select(F.col("id").alias("zone_record_id"),
                                                       F.col("zone_name").alias("zone_id"))
    return rooms.join(open_zones, "zone_record_id", "inner").select(
        F.col("room_name").alias("room_id"), "zone_id", F.lit(unlocked_at).cast("timestamp").alias("unlocked_at"))


def seed_claimable_rooms(store: TableStore, zones: DataFrame, rooms: DataFrame,
                         unlocked_at: _dt.datetime) -> DataFrame:
    """Insert absent claimable rooms, then list them per zone as text (room ids in order)."""
    insert_if_absent(store, "claimable_rooms", claimable_rooms(zones, rooms, unlocked_at), ["room_id"])
    held = store.read("claimable_rooms")
    return held.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("rooms"),
        F.expr("listagg(room_id, ', ') WITHIN GROUP (ORDER BY room_id)").alias("room_list"))
