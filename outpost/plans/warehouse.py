"""Star-schema builds: one function per warehouse table, and the loads that publish them.

A build takes source DataFrames and returns the table's rows (without
``loaded_at``). A load reads the extract with its declared schema, builds,
checks the rows against the table's rules and upserts them into a
:class:`~outpost.sources.store.TableStore`, returning the table as published.
Fact tables are partitioned by their day key so day filters prune files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpost.functions import columns as C
from outpost.operators.merge import last_per_key, snapshot_load, upsert
from outpost.operators.validate import TableSpec, check_and_count, check_table
from outpost.sources.store import TableStore
from outpost.sources.tables import read_table

CALENDAR_START = _dt.date(2025, 1, 1)
CALENDAR_END = _dt.date(2030, 12, 31)

#: Partition of tables whose rows go back many years, where a partition for each day would be too small.
MONTH = "month_key"

SPECS: dict[str, TableSpec] = {
    "dim_player": TableSpec("dim_player", ("player_id",), ("username", "xp", "level")),
    "dim_exam": TableSpec("dim_exam", ("exam_id",), ("course_name", "course_category", "passing_threshold")),
    "dim_room": TableSpec("dim_room", ("room_name",), ("zone_name",)),
    "dim_resource_type": TableSpec("dim_resource_type", ("resource_type_id",), ("name",)),
    "dim_recipe": TableSpec("dim_recipe", ("recipe_id",), ("name",)),
    "dim_zombie_type": TableSpec("dim_zombie_type", ("zombie_type_id",), ("name",)),
    "fact_game_session": TableSpec("fact_game_session", ("session_id",), ("date_key", "status"),
                                   ("player_count",), ("date_key",)),
    "fact_player_action": TableSpec("fact_player_action", ("action_id",),
                                    ("date_key", "session_id", "player_id", "started_at"), (), ("date_key",)),
    "fact_exam_attempt": TableSpec("fact_exam_attempt", ("attempt_id",),
                                   ("date_key", "player_id", "exam_id", "status", "passed"), (), ("date_key",)),
    "fact_resource_transaction": TableSpec("fact_resource_transaction", ("idempotency_key",),
                                           ("date_key", "player_id", "operation", "created_at"), (),
                                           ("date_key",)),
    "fact_resource_balance": TableSpec("fact_resource_balance",
                                       ("snapshot_date_key", "player_id", "resource_type_id"), ("quantity",),
                                       (), ("snapshot_date_key",)),
    "fact_trade": TableSpec("fact_trade", ("trade_id",), ("date_key",), ("items_offered", "items_requested"),
                            (MONTH,)),
    "fact_craft": TableSpec("fact_craft", ("craft_id",), ("date_key", "player_id"), (), ("date_key",)),
    "fact_base_snapshot": TableSpec("fact_base_snapshot", ("snapshot_date_key", "player_id"), (),
                                    ("rooms_claimed", "barricade_levels", "facility_levels", "decorations",
                                     "morale_bonus"), ("snapshot_date_key",)),
    "fact_zombie_instance": TableSpec("fact_zombie_instance", ("instance_id",), ("date_key",), (),
                                      ("date_key",)),
}


# ---------------------------------------------------------------- builds

def build_dim_date(spark: SparkSession, start: _dt.date = CALENDAR_START,
                   end: _dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``: key, parts, English weekday, weekend flag."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        C.date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "EEEE").alias("weekday"),
        (F.weekday("date") >= 5).alias("is_weekend"),
    )


def build_dim_player(players: DataFrame) -> DataFrame:
    """Public player fields, XP and level. E-mail and password hash are never selected."""
    return players.select(
        F.col("id").alias("player_id"), "username", "nickname", "group_name", "xp",
        C.player_level("xp").alias("level"),
        F.col("created_on_utc").alias("registered_at"),
    )


def build_dim_exam(exams: DataFrame) -> DataFrame:
    return exams.select(
        F.col("id").alias("exam_id"), "course_name", "course_category", "passing_threshold",
        C.json_length("questions").alias("question_count"),
    )


def build_fact_exam_attempt(attempts: DataFrame) -> DataFrame:
    return attempts.select(
        F.col("id").alias("attempt_id"),
        C.date_key("started_at").alias("date_key"),
        "player_id",
        F.col("exam_record_id").alias("exam_id"),
        "course_category", "status",
        C.status_flag("status", "passed").alias("passed"),
        "grade", "correct_count", "total_questions",
        C.seconds_between("started_at", "finished_at").alias("duration_seconds"),
    )


def build_fact_game_session(sessions: DataFrame, roster: DataFrame) -> DataFrame:
    """Sessions with decoded status, roster size (every roster row counts) and duration.

    The roster is aggregated once per session before the join, so the join
    sees one row per session on both sides.
    """
    counts = roster.groupBy("session_id").agg(F.count(F.lit(1)).alias("player_count"))
    return (sessions.join(counts, sessions["id"] == counts["session_id"], "left")
            .select(
                sessions["id"].alias("session_id"),
                C.date_key("created_on_utc").alias("date_key"),
                "zone_id",
                C.decode_enum(sessions["status"], C.SESSION_STATUS).alias("status"),
                F.coalesce(F.col("player_count"), F.lit(0)).cast("int").alias("player_count"),
                "max_players", "cycle_number", "started_at", "finished_at",
                C.seconds_between("started_at", "finished_at").alias("duration_seconds"),
            ))


def build_fact_player_action(actions: DataFrame) -> DataFrame:
    return actions.select(
        F.col("id").alias("action_id"),
        C.date_key("started_at").alias("date_key"),
        "session_id", "player_id",
        C.decode_enum("action_type", C.ACTION_TYPE).alias("action_type"),
        "target_node_id",
        C.decode_enum("status", C.ACTION_STATUS).alias("status"),
        "duration_seconds", "started_at",
    )


def build_fact_resource_transaction(tx: DataFrame) -> DataFrame:
    """One fact per idempotency key; the row with the largest ``seq`` supplies every value."""
    facts = tx.select(
        "idempotency_key", "seq",
        C.date_key("created_at").alias("date_key"),
        "player_id", "operation",
        C.gathered_amount("operation", "result").alias("amount_gathered"),
        "created_at",
    )
    return last_per_key(facts, ["idempotency_key"], ["seq"]).drop("seq")


def build_fact_resource_balance(inventories: DataFrame) -> DataFrame:
    """One row per player and resource from ``inventories(player_id, resources)``.

    ``resources`` is a map of resource to quantity, or its JSON text; numbers
    are truncated toward zero. An empty or null map gives no rows.
    """
    res = inventories.schema["resources"].dataType.simpleString()
    resources = F.col("resources")
    if res == "string":
        resources = F.from_json(resources, "map<string,string>")
    exploded = inventories.select("player_id", F.explode(resources).alias("resource_type_id", "q"))
    qty = F.col("q").cast("string").try_cast("double")
    return exploded.select(
        "player_id", "resource_type_id",
        F.when(qty >= 0, F.floor(qty)).otherwise(F.ceil(qty)).cast("int").alias("quantity"),
    )


def build_fact_trade(trades: DataFrame, trade_items: DataFrame) -> DataFrame:
    """Trades with summed quantities offered (side 0) and requested (side 1), 0 when none."""
    sides = trade_items.groupBy("trade_id").agg(
        F.sum(F.when(F.col("side") == 0, F.col("quantity"))).alias("offered"),
        F.sum(F.when(F.col("side") == 1, F.col("quantity"))).alias("requested"),
    )
    return (trades.join(sides, trades["id"] == sides["trade_id"], "left")
            .select(
                trades["id"].alias("trade_id"),
                C.date_key("created_on_utc").alias("date_key"),
                "from_player_id", "to_player_id",
                F.coalesce("offered", F.lit(0)).cast("int").alias("items_offered"),
                F.coalesce("requested", F.lit(0)).cast("int").alias("items_requested"),
            ))


def build_dim_room(rooms: DataFrame, zones: DataFrame, spawn_points: DataFrame) -> DataFrame:
    """Rooms with their zone and spawn-point count; a room without a zone is dropped."""
    spawns = spawn_points.groupBy("room_record_id").agg(F.count(F.lit(1)).alias("spawn_points"))
    z = zones.select(F.col("id").alias("zone_record_id"), F.col("zone_name"),
                     F.col("name").alias("zone_title"), F.col("unlocked").alias("zone_unlocked"))
    return (rooms.join(z, "zone_record_id", "inner")
            .join(spawns, rooms["id"] == spawns["room_record_id"], "left")
            .select("room_name", "full_room_name", F.col("type").alias("room_type"), "resource_type",
                    "zone_name", "zone_title", "zone_unlocked",
                    F.coalesce("spawn_points", F.lit(0)).cast("int").alias("spawn_points")))


def build_dim_resource_type(resource_types: DataFrame) -> DataFrame:
    return resource_types.select("resource_type_id", "name", "stackable")


def build_fact_base_snapshot(bases: DataFrame, base_rooms: DataFrame, facilities: DataFrame,
                             decorations: DataFrame) -> DataFrame:
    """Per base: mood and five measures, each 0 when empty.

    Each child table is aggregated once on its own and then joined, instead of
    one correlated subquery (and one join) per measure.
    """
    rooms = base_rooms.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("rooms_claimed"), F.sum("barricade_level").alias("barricade_levels"))
    fac = facilities.groupBy("player_id").agg(F.sum("level").alias("facility_levels"))
    dec = decorations.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("decorations"), F.sum("morale_bonus").alias("morale_bonus"))
    joined = bases.select("player_id", "kiki_mood") \
        .join(rooms, "player_id", "left").join(fac, "player_id", "left").join(dec, "player_id", "left")
    measures = ["rooms_claimed", "barricade_levels", "facility_levels", "decorations", "morale_bonus"]
    return joined.select("player_id", "kiki_mood",
                         *[F.coalesce(F.col(m), F.lit(0)).cast("int").alias(m) for m in measures])


def build_dim_recipe(recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Recipes with unlock type defaulted to 'none' and ingredients as 'wood x3, metal x1'."""
    text = ingredients.groupBy("recipe_id").agg(
        F.expr("listagg(concat(resource_type, ' x', cast(amount AS STRING)), ', ') "
               "WITHIN GROUP (ORDER BY position)").alias("ingredients"))
    return (recipes.join(text, "recipe_id", "left")
            .select("recipe_id", "name", F.col("output").alias("output_item"),
                    C.empty_to("unlock_type", "none").alias("unlock_type"),
                    F.coalesce("ingredients", F.lit("")).alias("ingredients")))


def build_fact_craft(crafts: DataFrame) -> DataFrame:
    return crafts.select(
        "craft_id", C.date_key("created_at").alias("date_key"), "player_id", "recipe_id", "status",
        C.status_flag("status", "completed").alias("succeeded"), "item_delivered",
        C.seconds_between("created_at", "completed_at").alias("duration_seconds"),
    )


def build_dim_zombie_type(types: DataFrame) -> DataFrame:
    return types.select(
        F.col("_id").alias("zombie_type_id"), "name", "category",
        F.col("baseHealth").alias("base_health"), F.col("attackStrength").alias("attack_strength"),
        F.col("specialAbility").alias("special_ability"),
        F.coalesce(F.col("curable"), F.lit(False)).alias("curable"),
    )


def build_fact_zombie_instance(instances: DataFrame) -> DataFrame:
    return instances.select(
        F.col("_id").alias("instance_id"), C.date_key("createdAt").alias("date_key"),
        F.col("typeId").alias("zombie_type_id"), "category", F.col("worldZoneId").alias("zone_id"),
        F.col("spawnPoint").alias("spawn_point"), F.col("cycleId").alias("cycle_id"), "health",
        F.col("createdAt").alias("spawned_at"),
    )


# ---------------------------------------------------------------- loads

def published(store: TableStore, table: str, columns: list[str]) -> DataFrame:
    """The published table with its columns in build order (partition columns read back last)."""
    return store.read(table).select(*[c for c in columns if c != "loaded_at"], "loaded_at")


class RejectedTable(Exception):
    """Raised when a table breaks its rules; the load publishes nothing."""


def with_partition(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """``rows`` with the month that they are stored under, if the table is stored by month."""
    return rows.withColumn(MONTH, F.floor(F.col("date_key") / 100).cast("int")) if MONTH in spec.partition_by else rows


def load_table(store: TableStore, table: str, rows: DataFrame, *, order: list[str] | None = None,
               loaded_at: _dt.datetime | None = None, check: bool = True) -> DataFrame:
    """Check ``rows`` against the table's rules, upsert them and return the published table."""
    spec = SPECS[table]
    known = None
    if check:
        errors, known = check_and_count(rows, spec)
        if errors:
            raise RejectedTable("; ".join(errors))
    upsert(store, table, with_partition(rows, spec), list(spec.keys), order=order, loaded_at=loaded_at,
           partition_by=list(spec.partition_by) or None, known_rows=known, keys_unique=check)
    return published(store, table, rows.columns)


def load_snapshot(store: TableStore, table: str, rows: DataFrame, keys: list[str], as_of: _dt.date,
                  loaded_at: _dt.datetime | None = None) -> DataFrame:
    spec = SPECS[table]
    day_key = as_of.year * 10000 + as_of.month * 100 + as_of.day
    errors = check_table(rows.withColumn("snapshot_date_key", F.lit(day_key)), spec)
    if errors:
        raise RejectedTable("; ".join(errors))
    snapshot_load(store, table, rows, keys, as_of, loaded_at=loaded_at)
    return published(store, table, ["snapshot_date_key", *rows.columns])


def read_sources(spark: SparkSession, root: str, table: str) -> dict[str, DataFrame]:
    """The extracts a code-backed table is built from, with only the columns it uses."""
    def r(name: str, cols: list[str] | None = None) -> DataFrame:
        return read_table(spark, root, name, cols)

    if table == "dim_player":
        return {"players": r("players", ["id", "username", "nickname", "group_name", "xp", "created_on_utc"])}
    if table == "dim_exam":
        return {"exams": r("exams")}
    if table == "fact_exam_attempt":
        return {"attempts": r("attempts")}
    if table == "fact_game_session":
        return {"sessions": r("game_sessions"), "roster": r("session_players", ["session_id"])}
    if table == "fact_player_action":
        return {"actions": r("player_actions")}
    if table == "fact_resource_transaction":
        return {"tx": r("resource_transactions",
                        ["seq", "idempotency_key", "player_id", "operation", "result", "created_at"])}
    raise KeyError(table)


BUILDERS = {
    "dim_player": lambda s: build_dim_player(s["players"]),
    "dim_exam": lambda s: build_dim_exam(s["exams"]),
    "fact_exam_attempt": lambda s: build_fact_exam_attempt(s["attempts"]),
    "fact_game_session": lambda s: build_fact_game_session(s["sessions"], s["roster"]),
    "fact_player_action": lambda s: build_fact_player_action(s["actions"]),
    "fact_resource_transaction": lambda s: build_fact_resource_transaction(s["tx"]),
}


def load_from_extracts(spark: SparkSession, root: str, warehouse: str, table: str,
                       loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Read, build, check and upsert one code-backed table; return it as published."""
    rows = BUILDERS[table](read_sources(spark, root, table))
    return load_table(TableStore(spark, warehouse), table, rows, loaded_at=loaded_at)


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    from outpost.session import scratch_path
    return warehouse or scratch_path(spark, "warehouse")


def load_dim_date(spark: SparkSession, warehouse: str, start: _dt.date = CALENDAR_START,
                  end: _dt.date = CALENDAR_END) -> DataFrame:
    """Add the calendar days from ``start`` to ``end`` that dim_date lacks; return dim_date."""
    from outpost.operators.merge import insert_if_absent
    store = TableStore(spark, warehouse)
    insert_if_absent(store, "dim_date", build_dim_date(spark, start, end), ["date_key"])
    return store.read("dim_date")


def load_dim_player(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load dim_player: public names, XP and level; e-mail and hash are never read."""
    return load_from_extracts(spark, root, _warehouse(spark, warehouse), "dim_player")


def load_dim_exam(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load dim_exam: course, category, threshold and question count."""
    return load_from_extracts(spark, root, _warehouse(spark, warehouse), "dim_exam")


def load_fact_exam_attempt(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load fact_exam_attempt, partitioned by day key."""
    return load_from_extracts(spark, root, _warehouse(spark, warehouse), "fact_exam_attempt")


def load_fact_game_session(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load fact_game_session with roster size and duration, partitioned by creation day."""
    return load_from_extracts(spark, root, _warehouse(spark, warehouse), "fact_game_session")


def load_fact_player_action(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load fact_player_action with decoded enums, partitioned by start day."""
    return load_from_extracts(spark, root, _warehouse(spark, warehouse), "fact_player_action")


def load_fact_resource_transaction(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load fact_resource_transaction, one fact per idempotency key (largest seq wins)."""
    return load_from_extracts(spark, root, _warehouse(spark, warehouse), "fact_resource_transaction")


def load_fact_resource_balance(spark: SparkSession, inventories: DataFrame, as_of: _dt.date,
                               warehouse: str | None = None) -> DataFrame:
    """Snapshot ``inventories(player_id, resources)`` into the ``as_of`` day of fact_resource_balance."""
    store = TableStore(spark, _warehouse(spark, warehouse))
    rows = build_fact_resource_balance(inventories)
    return load_snapshot(store, "fact_resource_balance", rows, ["player_id", "resource_type_id"], as_of)


def load_built(spark: SparkSession, table: str, rows: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Check and upsert already-built rows of ``table``; return the published table."""
    return load_table(TableStore(spark, _warehouse(spark, warehouse)), table, rows)
