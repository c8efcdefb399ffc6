"""Crafting: recipe eligibility per player and new unlocks from events.

Inputs: ``recipes(recipe_id, name, output, unlock_type, unlock_min_level,
unlock_exam_id, unlock_zone_id, unlock_resource_type, created_at)`` and
``recipe_ingredients(recipe_id, resource_type, amount, position)``. The
recipe catalogue is small and of fixed size; it is checked and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpost.functions import columns as C
from outpost.plans.events import unpack

GATES = ("playerLevel", "examPassed", "zoneUnlocked", "resourceDiscovered")


def _recipe_costs(recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    summed = ingredients.groupBy("recipe_id", "resource_type").agg(F.sum("amount").alias("amount"))
    costs = summed.groupBy("recipe_id").agg(F.sort_array(F.collect_list(F.struct("resource_type", "amount")))
                                            .alias("costs"))
    return recipes.join(costs, "recipe_id", "left").withColumn(
        "costs", F.coalesce("costs", F.array().cast("array<struct<resource_type:string,amount:bigint>>")))


def _player_facts(passed_exams: DataFrame, unlocked_zones: DataFrame, discovered: DataFrame, balances: DataFrame) -> DataFrame:
    """One row per player: the names of passed ``exams``, unlocked ``zones`` and ``found`` resources, and balances ``bal`` by resource."""
    named = lambda rows, kind, name: rows.select("player_id", F.lit(kind).alias("kind"), F.col(name).cast("string").alias("name"))
    rows = named(passed_exams, "exam", "exam_id").unionByName(named(unlocked_zones, "zone", "zone_id")) \
        .unionByName(named(discovered, "found", "resource_type")) \
        .unionByName(balances.select("player_id", F.lit("stock").alias("kind"), F.col("resource_type").alias("name"), "quantity"),
                     allowMissingColumns=True)
    once = rows.where("player_id IS NOT NULL AND name IS NOT NULL").groupBy("player_id", "kind", "name").agg(F.sum("quantity").alias("q"))
    names = lambda kind: F.collect_list(F.when(F.col("kind") == kind, F.col("name")))
    return once.groupBy("player_id").agg(
        names("exam").alias("exams"), names("zone").alias("zones"), names("found").alias("found"),
        F.map_from_entries(F.collect_list(F.when(F.col("kind") == "stock", F.struct("name", "q")))).alias("bal"))


def recipe_eligibility(players: DataFrame, recipes: DataFrame, ingredients: DataFrame, passed_exams: DataFrame,
                       unlocked_zones: DataFrame, discovered: DataFrame, balances: DataFrame) -> DataFrame:
    """Per player and recipe: unlocked or not, the unmet condition, and the missing materials.

    ``players(player_id, level)``; ``passed_exams(player_id, exam_id)``;
    ``unlocked_zones(player_id, zone_id)``; ``discovered(player_id,
    resource_type)``; ``balances(player_id, resource_type, quantity)``.
    A player's facts are gathered into one row and joined once, without a broadcast since they grow with the players.
    Each player is then expanded with the recipe catalogue, and the gates and the
    missing materials are looked up in that row.
    """
    catalogue = _recipe_costs(recipes, ingredients).where("recipe_id IS NOT NULL").select(
        "recipe_id", C.empty_to("unlock_type", "none").alias("unlock_type"), "unlock_min_level",
        "unlock_exam_id", "unlock_zone_id", "unlock_resource_type", "costs")
    facts = _player_facts(passed_exams, unlocked_zones, discovered, balances)
    recipe_rows = catalogue.agg(F.collect_list(F.struct("*"))).scalar()
    # A fixed number of parts: judged by their size before the expansion, all players would be put into one task.
    parts = int(players.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    j = players.select("player_id", "level").join(facts.hint("merge"), "player_id", "left").repartition(parts, F.xxhash64("player_id")) \
        .withColumn("_recipes", recipe_rows).select("*", F.inline("_recipes")).drop("_recipes")
    holds = lambda names, gate: F.coalesce(F.array_contains(names, F.col(gate)), F.lit(False))
    t = F.col("unlock_type")
    unmet = (F.when((t == "playerLevel") & ~(F.col("level") >= F.col("unlock_min_level")),
                    F.format_string("level %d below %d", F.col("level"), F.col("unlock_min_level")))
             .when((t == "examPassed") & ~holds("exams", "unlock_exam_id"),
                   F.concat(F.lit("exam "), F.col("unlock_exam_id"), F.lit(" not passed")))
             .when((t == "zoneUnlocked") & ~holds("zones", "unlock_zone_id"),
                   F.concat(F.lit("zone "), F.col("unlock_zone_id"), F.lit(" locked")))
             .when((t == "resourceDiscovered") & ~holds("found", "unlock_resource_type"),
                   F.concat(F.lit("resource "), F.col("unlock_resource_type"), F.lit(" not discovered")))
             .when(~t.isin("none", *GATES), F.concat(F.lit("unknown gate "), t)))
    short = F.filter("costs", lambda c: F.coalesce(F.try_element_at("bal", c["resource_type"]), F.lit(0))
                     < c["amount"])
    missing = F.array_join(F.transform(short, lambda c: F.concat(
        c["resource_type"], F.lit("="),
        (c["amount"] - F.coalesce(F.try_element_at("bal", c["resource_type"]), F.lit(0))).cast("string"))), ",")
    return j.select("player_id", "recipe_id", "unlock_type", unmet.isNull().alias("unlocked"),
                    unmet.alias("unmet_condition"), missing.alias("missing_materials"),
                    (unmet.isNull() & (F.size(short) == 0)).alias("can_craft"))


def new_unlocks(envelopes: DataFrame, recipes: DataFrame, held_recipes: DataFrame,
                claimable: DataFrame) -> DataFrame:
    """Recipes newly opened by exam passes, and rooms newly claimable from zone unlocks.

    ``held_recipes(player_id, recipe_id)`` and ``claimable(room_id)`` are what
    is already held; those are excluded. Each unlock is dated at its first
    event. Output: ``kind, player_id, item_id, zone_id, unlocked_at``.
    """
    passes = unpack(envelopes, "exam.passed").select(F.col("playerId").alias("player_id"),
                                                     F.col("examId").cast("string").alias("exam_id"),
                                                     "published_at")
    gated = (recipes.where(F.col("unlock_type") == "examPassed")
                               .select("recipe_id", F.col("unlock_exam_id").alias("exam_id")))
    opened = passes.join(gated, "exam_id", "inner").groupBy("player_id", "recipe_id") \
        .agg(F.min("published_at").alias("unlocked_at")) \
        .join(held_recipes.select("player_id", "recipe_id"), ["player_id", "recipe_id"], "left_anti")
    zones = unpack(envelopes, "zone.unlocked")
    rooms = zones.select(F.col("zoneId").alias("zone_id"), F.explode("roomsAdded").alias("room_id"),
                         "published_at").groupBy("room_id", "zone_id").agg(F.min("published_at").alias("unlocked_at"))
    rooms = rooms.join(claimable.select("room_id"), "room_id", "left_anti")
    return opened.select(F.lit("recipe").alias("kind"), "player_id", F.col("recipe_id").alias("item_id"),
                         F.lit(None).cast("string").alias("zone_id"), "unlocked_at").unionByName(
        rooms.select(F.lit("room").alias("kind"), F.lit(None).cast("string").alias("player_id"),
                     F.col("room_id").alias("item_id"), "zone_id", "unlocked_at"))
