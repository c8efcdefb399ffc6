"""Settling player trades in order on both sides' inventories.

Whether a trade completes depends on what all earlier trades left to both players, so trades can't be judged one by one
in parallel, and a player who trades with everybody ties them all together. They are settled in rounds instead. A round
bounds what each player owns before each trade: at least if every open trade before it that takes from the stock completes and none that
adds to it does, at most the other way round. Trades that the bounds decide are settled, which
narrows the bounds of the next round. The earliest open trade is always decided, so the rounds end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpost.operators.merge import first_per_key
from outpost.operators.ordering import prefix_sums, with_order_buckets
from outpost.plans.economy import first_requests, gathered_stock
from outpost.session import scratch_path
from outpost.sources.store import TableStore
from outpost.sources.tables import read_table

OFFERED, REQUESTED = "wood", "metal"
STOCKS_TABLE = "player_stocks"
_PAYLOAD = "tradeId string, fromPlayerId string, toPlayerId string, items bigint"
_TRADE = ["trade_id", "from_player_id", "to_player_id", "items"]


def trades_from_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per trade announced on the event bus, from its first complete envelope: who trades how many items, and when."""
    said = envelopes.where(F.lower("topic") == F.lit("trade.completed")) \
        .select("message_id", "published_at", F.from_json("payload", _PAYLOAD).alias("p")).select(
            F.col("p.tradeId").alias("trade_id"), F.col("p.fromPlayerId").alias("from_player_id"),
            F.col("p.toPlayerId").alias("to_player_id"), F.col("p.items").alias("items"), "published_at", "message_id")
    whole = said.dropna(subset=_TRADE).where(F.col("items") > 0)
    return first_per_key(whole, ["trade_id"], ["published_at", "message_id"]).select(*_TRADE, "published_at")


def _moves(trades: DataFrame, stocks: DataFrame, offered: str, requested: str) -> DataFrame:
    """What each trade would change in each inventory and needs to be there, after the opening stocks as moves of their own."""
    own = F.col("from_player_id") == F.col("to_player_id")
    side = lambda player, resource, gives: F.struct(
        F.col(player).alias("player_id"), F.lit(resource).alias("resource"),
        F.when(own, 0).when(F.lit(gives), -F.col("items")).otherwise(F.col("items")).alias("change"),
        F.when(F.lit(gives), F.col("items")).otherwise(0).alias("needed"))
    sides = F.array(side("from_player_id", offered, True), side("to_player_id", requested, True),
                    side("to_player_id", offered, False), side("from_player_id", requested, False))
    # Who trades with themselves must own both, and nothing moves.
    moves = trades.select("trade_id", "published_at", F.explode(F.filter(sides, lambda m: ~own | (m["needed"] > 0))).alias("m")) \
        .select("trade_id", "published_at", "m.*", F.lit(None).cast("boolean").alias("completed"))
    opening = stocks.where(F.col("resource").isin(offered, requested)).select(
        F.lit("").alias("trade_id"), F.lit(None).cast("timestamp").alias("published_at"), "player_id", "resource",
        F.col("balance").cast("bigint").alias("change"), F.lit(0).cast("bigint").alias("needed"), F.lit(True).alias("completed"))
    return moves.unionByName(opening)


def settle_trades(trades: DataFrame, stocks: DataFrame, offered: str = OFFERED, requested: str = REQUESTED) -> tuple[DataFrame, DataFrame]:
    """Settle ``trades`` by published_at, then trade_id, on ``stocks`` (player_id, resource, balance).

    The from player gives ``items`` of ``offered`` for as many of ``requested``. Returns the trades with their status,
    'completed' if both own what they give or else 'rejected', and the stocks after the last trade.
    """
    spark = trades.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        df.write.parquet(out := scratch_path(spark, "trades"))
        return spark.read.parquet(out)

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    moves = stored(with_order_buckets(_moves(trades, stocks, offered, requested), "published_at", buckets))
    everything, settled = moves, None
    undecided = F.col("completed").isNull()
    change = F.col("change")
    while not moves.where(undecided).isEmpty():
        bounds = {"least": F.when(F.col("completed"), change).when(undecided & (change < 0), change).otherwise(0),
                  "most": F.when(F.col("completed"), change).when(undecided & (change > 0), change).otherwise(0)}
        run = prefix_sums(moves, ["player_id", "resource"], ["published_at", "trade_id"], bounds)
        before = lambda c: F.col(c) - bounds[c]
        judged = run.where(undecided & (F.col("needed") > 0)).groupBy("trade_id").agg(
            F.bool_and(before("least") >= F.col("needed")).alias("can"), F.bool_or(before("most") < F.col("needed")).alias("cannot"))
        new = stored(judged.where("can OR cannot").select("trade_id", F.col("can").alias("decided")))
        settled = new if settled is None else settled.unionByName(new)
        moves = moves.join(new, "trade_id", "left").withColumn("completed", F.coalesce("completed", "decided")).drop("decided")
        # Inventories without an open trade are done with.
        moves = stored(moves.join(moves.where(undecided).select("player_id", "resource").distinct(), ["player_id", "resource"], "left_semi"))
    if settled is None:
        return trades.select(*_TRADE, F.lit("rejected").alias("status")), stocks.select("player_id", "resource", "balance")
    outcome = trades.join(settled, "trade_id").select(*_TRADE, F.when(F.col("decided"), F.lit("completed")).otherwise(F.lit("rejected")).alias("status"))
    moved = everything.join(settled.where("decided"), "trade_id", "left_semi").select("player_id", "resource", F.col("change").alias("balance"))
    return outcome, stocks.select("player_id", "resource", "balance").unionByName(moved).groupBy("player_id", "resource").agg(F.sum("balance").alias("balance"))


def settle_trades_job(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Settle the announced trades on the gathered stocks; the stocks that they leave go to a table of the store."""
    stocks = gathered_stock(first_requests(read_table(spark, root, "resource_transactions")))
    outcome, left = settle_trades(trades_from_envelopes(read_table(spark, root, "envelopes")), stocks)
    TableStore(spark, store_root).publish(STOCKS_TABLE, left)
    return outcome


def settle_trades_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Trades settled from the extracts, with the stocks in a new store."""
    return settle_trades_job(spark, root, scratch_path(spark, "trade-store"))
