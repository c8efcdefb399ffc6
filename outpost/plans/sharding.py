"""Consistent-hash placement of cache keys, and the keys moved when a node joins.

A key's position is the first 4 bytes of the MD5 digest of its UTF-8 text,
read as an unsigned big-endian integer. Each node owns points
``node + '#' + i`` for i in 0..vnodes-1; a key belongs to the first point at
or after its position, wrapping to the smallest point, with equal points
going to the smaller node name.

The ring is small (nodes x vnodes points). It is cut into arcs, and each arc
is split at fixed-width position buckets, so the lookup is an equi-join on
the bucket plus a range check inside it: a broadcast hash join rather than
a nested-loop range join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outpost.sources.tables import read_table

VNODES = 160
NODES = ["cache-a:6379", "cache-b:6379", "cache-c:6379"]
NODES_AFTER = NODES + ["cache-d:6379"]
KEY_PREFIX = "player:"
RING_SIZE = 1 << 32
BUCKET_BITS = 12  # 4,096 buckets of 2^20 positions each
_BUCKET_SHIFT = 32 - BUCKET_BITS


def ring_position(text: Column) -> Column:
    """First 4 MD5 bytes of ``text`` as an unsigned big-endian integer (0 .. 2^32 - 1)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def ring_arcs(spark: SparkSession, nodes: list[str], vnodes: int = VNODES) -> DataFrame:
    """Arcs ``(bucket, lo, hi, node)``: positions in (lo, hi] of ``bucket`` belong to ``node``.

    Built from the node list alone, so its size (nodes x vnodes plus the
    bucket count) is known before it is broadcast.
    """
    node_df = spark.createDataFrame([(n, i) for i, n in enumerate(nodes)], "node string, node_rank int")
    points = node_df.select("node", F.explode(F.sequence(F.lit(0), F.lit(vnodes - 1))).alias("i")) \
        .select("node", ring_position(F.concat(F.col("node"), F.lit("#"), F.col("i").cast("string"))).alias("pos"))
    # Equal points go to the smaller node name.
    points = points.groupBy("pos").agg(F.min("node").alias("node"))
    # The points are as many as the caller's nodes make, so one ordered pass over them is fine.
    w = Window.orderBy("pos")
    arcs = points.select("node", F.col("pos").alias("hi"), F.lag("pos").over(w).alias("lo"),
                         F.first("node").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                         .alias("first_node"),
                         F.last("pos").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                         .alias("max_pos"))
    # The first point also owns the wrap-around arc above the largest point.
    wrap = arcs.where(F.col("lo").isNull()).select(
        F.col("first_node").alias("node"), F.col("max_pos").alias("lo"), F.lit(RING_SIZE - 1).cast("bigint")
        .alias("hi"))
    low = arcs.select("node", F.coalesce("lo", F.lit(-1).cast("bigint")).alias("lo"), "hi")
    whole = low.unionByName(wrap)
    b_lo = F.shiftright(F.col("lo") + 1, _BUCKET_SHIFT)
    b_hi = F.shiftright(F.col("hi"), _BUCKET_SHIFT)
    return whole.where(F.col("hi") > F.col("lo")).select(
        "node", "lo", "hi", F.explode(F.sequence(b_lo, b_hi)).alias("bucket"))


def assign_shards(keys: DataFrame, spark: SparkSession, nodes: list[str] = NODES, vnodes: int = VNODES,
                  key_col: str = "shard_key") -> DataFrame:
    """Owner node of every key on the ring: ``(shard_key, position, node)``."""
    placed = keys.select(F.col(key_col).alias("shard_key"), ring_position(F.col(key_col)).alias("position"))
    return with_owner(placed, spark, nodes, vnodes, "node")


def with_owner(placed: DataFrame, spark: SparkSession, nodes: list[str], vnodes: int, name: str) -> DataFrame:
    """``placed`` (with a ring ``position``) with the node that owns the position as column ``name``."""
    arcs = F.broadcast(ring_arcs(spark, nodes, vnodes).withColumnRenamed("node", name))
    joined = placed.withColumn("bucket", F.shiftright(F.col("position"), _BUCKET_SHIFT)).join(arcs, "bucket", "inner")
    return joined.where((F.col("position") > F.col("lo")) & (F.col("position") <= F.col("hi"))).select(*placed.columns, name)


def modulo_shards(keys: DataFrame, nodes: list[str], key_col: str = "shard_key") -> DataFrame:
    """Plain modulo placement: node number ``position mod N`` in list order."""
    names = F.array(*[F.lit(n) for n in nodes])
    pos = ring_position(F.col(key_col))
    return keys.select(F.col(key_col).alias("shard_key"), pos.alias("position"),
                       F.element_at(names, (F.pmod(pos, F.lit(len(nodes))) + 1).cast("int")).alias("node"))


def player_keys(players: DataFrame) -> DataFrame:
    return players.select(F.concat(F.lit(KEY_PREFIX), F.col("id")).alias("shard_key"))


def shard_rebalance(keys: DataFrame, spark: SparkSession, before: list[str] = NODES,
                    after: list[str] = NODES_AFTER, vnodes: int = VNODES) -> DataFrame:
    """Keys per (scheme, old node, new node) when the node list changes, for ring and modulo.

    Both owners of a key follow from its position, so one scan counts all moves.
    """
    placed = keys.select(ring_position(F.col("shard_key")).alias("position"))
    number = lambda nodes: F.array(*[F.lit(n) for n in nodes])[F.pmod("position", F.lit(len(nodes))).cast("int")]
    both = with_owner(with_owner(placed, spark, before, vnodes, "old"), spark, after, vnodes, "new")
    moves = both.select(F.explode(F.array(
        F.struct(F.lit("ring").alias("scheme"), F.col("old").alias("old_node"), F.col("new").alias("new_node")),
        F.struct(F.lit("modulo").alias("scheme"), number(before).alias("old_node"), number(after).alias("new_node")))).alias("m"))
    return moves.groupBy("m.scheme", "m.old_node", "m.new_node").agg(F.count(F.lit(1)).alias("keys"))


def assign_shards_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    return assign_shards(player_keys(read_table(spark, root, "players", ["id"])), spark)


def shard_rebalance_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    return shard_rebalance(player_keys(read_table(spark, root, "players", ["id"])), spark)
