"""Resource-ledger jobs: replays, balances, shortfalls, refunds, node depletion and activity.

Ledger requests are ``(seq, idempotency_key, player_id, operation, node_id,
amounts, compensates, result, created_at)``; requests apply in order of
``created_at`` then ``seq``. Everything is a set-based DataFrame plan but the
balances, which :mod:`outpost.operators.ledger` replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outpost.functions import columns as C
from outpost.operators.ledger import ORDER, replayed_ledger
from outpost.operators.merge import first_per_key
from outpost.operators.ordering import prefix_sum
from outpost.plans.warehouse import build_fact_resource_transaction

NODE_CAPACITY = 1000


# ------------------------------------------------------------------ replays

def dedupe_idempotent(tx: DataFrame) -> DataFrame:
    """Mark each request as the first of its key or a replay, pointing at the first row's seq.

    The first row per key comes from an aggregate (partially combined on the
    map side) and is joined back; adaptive execution splits a hot key's
    partition of the join.
    """
    first = tx.groupBy("idempotency_key").agg(
        F.min_by("seq", F.struct(*ORDER)).alias("first_seq"))
    return tx.select("seq", "idempotency_key").join(first, "idempotency_key", "inner").select(
        "seq", "idempotency_key", (F.col("seq") != F.col("first_seq")).alias("is_replay"), "first_seq")


DEDUPE_IDEMPOTENT_SQL = """
SELECT seq, idempotency_key,
       seq <> first_value(seq) OVER (PARTITION BY idempotency_key ORDER BY created_at, seq) AS is_replay,
       first_value(seq) OVER (PARTITION BY idempotency_key ORDER BY created_at, seq) AS first_seq
FROM resource_transactions
"""


def first_requests(tx: DataFrame) -> DataFrame:
    """The first row of every idempotency key (by created_at, then seq)."""
    return first_per_key(tx, ["idempotency_key"], ORDER)


_FIRST_SQL = """first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY created_at, seq) AS rn
                 FROM resource_transactions) WHERE rn = 1
)"""


# ------------------------------------------------------------------ shortfalls

def _summed_amounts(rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """Amounts summed per resource for each row (a resource listed twice is added)."""
    ex = rows.select(*key_cols, F.explode("amounts").alias("a"))
    return ex.groupBy(*key_cols, F.col("a.resource_type").alias("resource")) \
        .agg(F.sum("a.amount").alias("amount"))


def gathered_stock(kept: DataFrame) -> DataFrame:
    """Per player and resource: the summed amounts of rows whose operation is 'gather'."""
    return _summed_amounts(kept.where(F.col("operation") == F.lit("gather")), ["player_id"]) \
        .withColumnRenamed("amount", "balance")


def cost_shortfall(tx: DataFrame) -> DataFrame:
    """Judge each spend alone against the player's gathered stock; list what is short."""
    kept = first_requests(tx)
    spends = kept.where(F.col("operation") == F.lit("spend")).select("idempotency_key", "player_id", "amounts")
    cost = _summed_amounts(spends, ["idempotency_key", "player_id"])
    short = cost.join(gathered_stock(kept), ["player_id", "resource"], "left") \
        .withColumn("diff", F.col("amount") - F.coalesce("balance", F.lit(0))) \
        .where(F.col("diff") > 0)
    listed = short.groupBy("idempotency_key").agg(
        F.array_sort(F.collect_list(F.struct("resource", "diff"))).alias("s"))
    text = F.array_join(F.transform("s", lambda x: F.concat(x["resource"], F.lit("="), x["diff"].cast("string"))),
                        ",")
    out = spends.select("idempotency_key", "player_id").join(
        listed.select("idempotency_key", text.alias("missing")), "idempotency_key", "left")
    missing = F.coalesce("missing", F.lit(""))
    return out.select("idempotency_key", "player_id", (missing == F.lit("")).alias("passes"),
                      missing.alias("missing"))


COST_SHORTFALL_SQL = f"""
WITH {_FIRST_SQL},
stock AS (SELECT player_id, a.resource_type AS resource, sum(a.amount) AS balance
          FROM (SELECT player_id, unnest(amounts) AS a FROM first WHERE operation = 'gather') GROUP BY 1, 2),
cost AS (SELECT idempotency_key, player_id, a.resource_type AS resource, sum(a.amount) AS amount
         FROM (SELECT idempotency_key, player_id, unnest(amounts) AS a FROM first WHERE operation = 'spend')
         GROUP BY 1, 2, 3),
short AS (SELECT c.idempotency_key, c.resource, c.amount - coalesce(s.balance, 0) AS diff
          FROM cost c LEFT JOIN stock s ON s.player_id = c.player_id AND s.resource = c.resource
          WHERE c.amount - coalesce(s.balance, 0) > 0),
txt AS (SELECT idempotency_key, string_agg(resource || '=' || diff, ',' ORDER BY resource COLLATE "C") AS missing
        FROM short GROUP BY 1)
SELECT f.idempotency_key, f.player_id, coalesce(t.missing, '') = '' AS passes, coalesce(t.missing, '') AS missing
FROM first f LEFT JOIN txt t USING (idempotency_key) WHERE f.operation = 'spend'
"""


# ------------------------------------------------------------------ refunds

def _amounts_by_resource(col: str) -> F.Column:
    """Amounts summed per resource, in the order of the resources."""
    entries = F.coalesce(F.col(col), F.array())
    names = F.array_sort(F.array_distinct(F.transform(entries, lambda a: a["resource_type"])))
    return F.transform(names, lambda n: F.struct(
        n.alias("r"),
        F.aggregate(F.filter(entries, lambda a: a["resource_type"].eqNullSafe(n)), F.lit(0).cast("bigint"),
                    lambda acc, a: acc + F.coalesce(a["amount"], F.lit(0)).cast("bigint")).alias("q")))


def reconcile_refunds(tx: DataFrame) -> DataFrame:
    """Label refunds (refunded, already_refunded, nothing_to_refund, refund_mismatch) and cancelled spends.

    Earlier and later go by created_at, then seq. A refund of any player that
    comes before the spend it names cancels that spend. A refund without a
    named key is granted. One that names a key not seen so far, or that of a
    cancelled spend, finds nothing; it mismatches if the named request isn't a
    spend of the same player over the same amounts. Of the refunds that
    match a spend, the first is granted.
    """
    kept = first_requests(tx).withColumn("at", F.struct(*ORDER))
    refunds = kept.where(F.col("operation") == F.lit("refund"))
    earliest = refunds.where(F.col("compensates").isNotNull()).groupBy("compensates").agg(F.min("at").alias("refund_at"))
    named = kept.join(earliest.withColumnRenamed("compensates", "idempotency_key"), "idempotency_key")
    is_spend = F.col("operation") == F.lit("spend")
    targets = named.select(F.col("idempotency_key").alias("compensates"), F.col("operation").alias("named_operation"), "refund_at",
                           F.col("player_id").alias("named_player"), F.col("at").alias("named_at"), F.col("amounts").alias("named_amounts"),
                           (is_spend & (F.col("refund_at") < F.col("at"))).alias("cancelled"))
    matched = refunds.join(targets, "compensates", "left")
    nothing = F.col("named_at").isNull() | (F.col("named_at") >= F.col("at")) | F.col("cancelled")
    same = (F.col("named_operation") == F.lit("spend")) & F.col("named_player").eqNullSafe(F.col("player_id")) \
        & (_amounts_by_resource("amounts") == _amounts_by_resource("named_amounts"))
    judged = matched.select("idempotency_key", "operation", "compensates", "at",
                            F.when(F.col("compensates").isNull(), F.lit("refunded"))
                            .when(nothing, F.lit("nothing_to_refund"))
                            .when(~same, F.lit("refund_mismatch")).alias("label"))
    granted = judged.where(F.col("label").isNull()).groupBy("compensates").agg(F.min("at").alias("granted_at"))
    label = F.coalesce("label", F.when(F.col("at") == F.col("granted_at"), F.lit("refunded")).otherwise(F.lit("already_refunded")))
    cancelled = named.where(is_spend & (F.col("refund_at") < F.col("at"))) \
        .select("idempotency_key", "operation", "compensates", F.lit("spend_cancelled").alias("label"))
    return judged.join(granted, "compensates", "left").select("idempotency_key", "operation", "compensates", label.alias("label")) \
        .unionByName(cancelled)


RECONCILE_REFUNDS_SQL = f"""
WITH {_FIRST_SQL},
rf AS (SELECT * FROM first WHERE operation = 'refund'),
cancelled AS (SELECT s.* FROM first s WHERE s.operation = 'spend' AND EXISTS (
    SELECT 1 FROM rf WHERE rf.compensates = s.idempotency_key AND (rf.created_at, rf.seq) < (s.created_at, s.seq))),
totals AS (SELECT idempotency_key, list_sort(list(struct_pack(r := r, q := q))) AS s FROM (
             SELECT idempotency_key, a.resource_type AS r, sum(a.amount) AS q
             FROM (SELECT idempotency_key, unnest(amounts) AS a FROM first) GROUP BY 1, 2) GROUP BY 1),
judged AS (
  SELECT r.idempotency_key, r.operation, r.compensates, r.created_at, r.seq,
         CASE WHEN r.compensates IS NULL THEN 'refunded'
              WHEN t.idempotency_key IS NULL OR t.idempotency_key IN (SELECT idempotency_key FROM cancelled) THEN 'nothing_to_refund'
              WHEN t.operation <> 'spend' OR t.player_id <> r.player_id OR coalesce(a.s, []) <> coalesce(b.s, []) THEN 'refund_mismatch'
         END AS label
  FROM rf r LEFT JOIN first t ON t.idempotency_key = r.compensates AND (t.created_at, t.seq) < (r.created_at, r.seq)
  LEFT JOIN totals a ON a.idempotency_key = r.idempotency_key LEFT JOIN totals b ON b.idempotency_key = t.idempotency_key)
SELECT idempotency_key, operation, compensates,
       coalesce(label, CASE WHEN row_number() OVER (PARTITION BY compensates, label ORDER BY created_at, seq) = 1
                            THEN 'refunded' ELSE 'already_refunded' END) AS label
FROM judged
UNION ALL
SELECT idempotency_key, operation, compensates, 'spend_cancelled' FROM cancelled
"""


# ------------------------------------------------------------------ nodes

def node_depletion(tx: DataFrame, capacity: int = NODE_CAPACITY) -> DataFrame:
    """Quantity left in each node after each gather, floored at 0, without respawn.

    The running total per node is a range-partitioned prefix sum, so a node
    that takes most gathers is still spread over many tasks.
    """
    kept = first_requests(tx).where((F.col("operation") == F.lit("gather")) & F.col("node_id").isNotNull())
    taken = kept.select("seq", "node_id", "created_at",
                        F.aggregate(F.coalesce("amounts", F.array()), F.lit(0).cast("bigint"),
                                    lambda acc, a: acc + F.coalesce(a["amount"], F.lit(0)).cast("bigint"))
                        .alias("taken"))
    run = prefix_sum(taken, ["node_id"], ORDER, "taken", "used")
    return run.select("seq", "node_id", "taken",
                      F.greatest(F.lit(0).cast("bigint"), F.lit(capacity) - F.col("used")).cast("bigint")
                      .alias("remaining"))


NODE_DEPLETION_SQL = f"""
WITH {_FIRST_SQL},
g AS (SELECT seq, node_id, created_at,
             coalesce((SELECT sum(x.amount) FROM (SELECT unnest(amounts) AS x)), 0)::BIGINT AS taken
      FROM first WHERE operation = 'gather' AND node_id IS NOT NULL)
SELECT seq, node_id, taken,
       greatest(0, 1000 - sum(taken) OVER (PARTITION BY node_id ORDER BY created_at, seq
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS remaining
FROM g
"""


# ------------------------------------------------------------------ balances

def ledger_balances(tx: DataFrame, partitions: int | None = None) -> DataFrame:
    """Outcome and balances after every request (see :func:`replayed_ledger`)."""
    return replayed_ledger(tx, partitions).drop("created_at", "moved")


def resource_flow_daily(tx: DataFrame) -> DataFrame:
    """Per UTC day and resource: units gathered, spent and refunded by applied requests, and the stock at the day's end.

    The stock runs over the daily sums, one row for each day of a resource.
    """
    moves = replayed_ledger(tx).where(F.col("outcome") == F.lit("applied")).select(
        C.utc_day("created_at").alias("date"), "operation", F.explode(F.from_json("moved", "map<string,bigint>")).alias("resource_type", "units"))
    units = lambda operation: F.coalesce(F.sum(F.when(F.col("operation") == F.lit(operation), F.col("units"))), F.lit(0))
    daily = moves.groupBy("date", "resource_type").agg(
        units("gather").alias("gathered"), units("spend").alias("spent"), units("refund").alias("refunded"))
    so_far = Window.partitionBy("resource_type").orderBy("date")
    return daily.withColumn("stock", F.sum(F.col("gathered") + F.col("refunded") - F.col("spent")).over(so_far))


# ------------------------------------------------------------------ activity

def player_activity_daily(players: DataFrame, actions: DataFrame, tx: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per registered player and UTC day: actions, gathered amount and exam attempts.

    The three measures are unioned and summed in one aggregate (one shuffle)
    instead of two full outer joins; only players in ``players`` are kept.
    """
    zero = F.lit(0).cast("bigint")
    a = actions.select("player_id", C.utc_day("started_at").alias("date"),
                       F.lit(1).cast("bigint").alias("actions"), zero.alias("gathered"), zero.alias("attempts"))
    facts = build_fact_resource_transaction(tx).where(F.col("operation") == F.lit("gather"))
    g = facts.select("player_id", C.utc_day("created_at").alias("date"), zero.alias("actions"),
                     F.col("amount_gathered").cast("bigint").alias("gathered"), zero.alias("attempts"))
    t = attempts.select("player_id", C.utc_day("started_at").alias("date"), zero.alias("actions"),
                        zero.alias("gathered"), F.lit(1).cast("bigint").alias("attempts"))
    summed = a.unionByName(g).unionByName(t).groupBy("player_id", "date").agg(
        F.sum("actions").alias("actions"), F.sum("gathered").alias("gathered"), F.sum("attempts").alias("attempts"))
    nonzero = summed.where((F.col("actions") != 0) | (F.col("gathered") != 0) | (F.col("attempts") != 0))
    return nonzero.join(players.select(F.col("id").alias("player_id")), "player_id", "left_semi") \
        .select("player_id", "date", "actions", "gathered", "attempts")


def active_players_approx(actions: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct players per UTC day of action start, from mergeable HLL sketches.

    Each task builds one sketch per day and the sketches are merged, so the
    cost is a scan and a tiny shuffle. With ``lg_config_k = 16`` the relative
    standard error is about 0.4%. The per-day sketches can also be kept (see
    :func:`daily_player_sketches`) and unioned for any range of days.
    """
    return daily_player_sketches(actions, lg_config_k).select(
        "date", F.hll_sketch_estimate("sketch").cast("bigint").alias("players"))


def daily_player_sketches(actions: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One HLL sketch of distinct player ids per UTC day (binary, mergeable with ``hll_union_agg``).

    Ids get a prefix, as a sketch passes over empty strings.
    """
    return actions.groupBy(C.utc_day("started_at").alias("date")).agg(
        F.hll_sketch_agg(F.concat(F.lit("#"), F.col("player_id")), lg_config_k).alias("sketch"))


PLAYER_ACTIVITY_DAILY_SQL = """
WITH fact AS (
  SELECT player_id, created_at, operation,
         CASE WHEN operation = 'gather'
              THEN coalesce(CAST(trunc(TRY_CAST(json_extract_string(result, '$.gathered') AS DOUBLE)) AS INTEGER), 0)
              ELSE 0 END AS amount
  FROM (SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY seq DESC) AS rn
        FROM resource_transactions) WHERE rn = 1
), u AS (
  SELECT player_id, CAST(timezone('UTC', started_at) AS DATE) AS date, 1 AS a, 0 AS g, 0 AS t FROM player_actions
  UNION ALL
  SELECT player_id, CAST(timezone('UTC', created_at) AS DATE), 0, amount, 0 FROM fact WHERE operation = 'gather'
  UNION ALL
  SELECT player_id, CAST(timezone('UTC', started_at) AS DATE), 0, 0, 1 FROM attempts
)
SELECT player_id, date, sum(a)::BIGINT AS actions, sum(g)::BIGINT AS gathered, sum(t)::BIGINT AS attempts
FROM u WHERE player_id IN (SELECT id FROM players)
GROUP BY 1, 2 HAVING sum(a) <> 0 OR sum(g) <> 0 OR sum(t) <> 0
"""


# ------------------------------------------------------------------ jobs over a folder of extracts

def _read(spark, root: str, name: str) -> DataFrame:
    from outpost.sources.tables import read_table
    return read_table(spark, root, name)


def dedupe_idempotent_from_extracts(spark, root: str) -> DataFrame:
    return dedupe_idempotent(_read(spark, root, "resource_transactions"))


def ledger_balances_from_extracts(spark, root: str) -> DataFrame:
    return ledger_balances(_read(spark, root, "resource_transactions"))


def resource_flow_daily_from_extracts(spark, root: str) -> DataFrame:
    return resource_flow_daily(_read(spark, root, "resource_transactions"))


def cost_shortfall_from_extracts(spark, root: str) -> DataFrame:
    return cost_shortfall(_read(spark, root, "resource_transactions"))


def reconcile_refunds_from_extracts(spark, root: str) -> DataFrame:
    return reconcile_refunds(_read(spark, root, "resource_transactions"))


def node_depletion_from_extracts(spark, root: str) -> DataFrame:
    return node_depletion(_read(spark, root, "resource_transactions"))


def player_activity_daily_from_extracts(spark, root: str) -> DataFrame:
    return player_activity_daily(_read(spark, root, "players"), _read(spark, root, "player_actions"),
                                 _read(spark, root, "resource_transactions"), _read(spark, root, "attempts"))


def active_players_approx_from_extracts(spark, root: str) -> DataFrame:
    return active_players_approx(_read(spark, root, "player_actions"))


# ------------------------------------------------------------------ XP, items and holds

def xp_progression(xp_events: DataFrame) -> DataFrame:
    """Running XP, level after each event and a level-up flag, from ``(seq, ts, player_id, xp_delta)``.

    The running total is a range-partitioned prefix sum, so a very active
    player is spread over many tasks; the level before an event follows from
    the total before it, so no ``lag`` is needed.
    """
    run = prefix_sum(xp_events, ["player_id"], ["ts", "seq"], "xp_delta", "xp")
    before = F.col("xp") - F.col("xp_delta")
    return run.select("seq", "player_id", "ts", "xp_delta", F.col("xp").cast("bigint"),
                      C.player_level("xp").alias("level"),
                      (C.player_level("xp") > C.player_level(before)).alias("level_up"))


def xp_events_from_envelopes(players: DataFrame, envelopes: DataFrame) -> DataFrame:
    """XP events: each player's registration XP baseline, then the XP gained per level-up event.

    Level-up events carry the player's XP total; the gain of an event is the
    total less the previous event's total (the first event starts from 0).
    Events at one time are ordered by ``seq``, a hash of the message id, here and
    in ``xp_progression``. Events of unknown players are dropped.
    """
    from outpost.operators.ordering import previous_value
    from outpost.plans.events import unpack
    ups = unpack(envelopes, "player.levelled-up").where(F.col("xp").isNotNull()).select(
        F.col("playerId").alias("player_id"), F.col("published_at").alias("ts"), F.xxhash64("message_id").alias("seq"),
        F.col("xp").cast("bigint").alias("total"))
    ups = ups.join(players.select(F.col("id").alias("player_id")), "player_id", "left_semi")
    prev = previous_value(ups, ["player_id"], ["ts", "seq"], "total", "prev_total")
    return prev.select("seq", "ts", "player_id",
                       (F.col("total") - F.coalesce("prev_total", F.lit(0))).alias("xp_delta"),
                       F.lit("level_up_event").alias("reason"))


SALVAGE_ITEM = "salvage"
TRADE_ITEM = "trade_goods"


def item_holdings(actions: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Net items per player from craft deliveries, both sides of trades and room clears.

    A completed craft delivers one of its item; a completed trade moves its
    item count from the offering to the receiving player; a completed room
    clear yields one salvage per started minute of its duration. All sources
    are unioned and summed in one aggregate.
    """
    from outpost.plans.events import unpack
    crafts = unpack(envelopes, "craft.completed").where(F.col("playerId").isNotNull()).select(
        F.col("playerId").alias("player_id"), F.col("item"), F.lit(1).cast("bigint").alias("quantity"))
    trades = unpack(envelopes, "trade.completed").where(F.col("items").isNotNull())
    give = trades.select(F.col("fromPlayerId").alias("player_id"), F.lit(TRADE_ITEM).alias("item"),
                         (-F.col("items")).cast("bigint").alias("quantity"))
    take = trades.select(F.col("toPlayerId").alias("player_id"), F.lit(TRADE_ITEM).alias("item"),
                         F.col("items").cast("bigint").alias("quantity"))
    clears = actions.where((F.col("action_type") == 2) & (F.col("status") == 1)).select(
        "player_id", F.lit(SALVAGE_ITEM).alias("item"),
        F.greatest(F.lit(0), F.ceil(F.col("duration_seconds") / F.lit(60.0))).cast("bigint").alias("quantity"))
    parts = crafts.unionByName(give).unionByName(take).unionByName(clears).where(F.col("player_id").isNotNull())
    return parts.groupBy("player_id", "item").agg(F.sum("quantity").alias("quantity"))


HOLD_SECONDS = 60


def final_balances(ledger: DataFrame, tx: DataFrame) -> DataFrame:
    """Per player and resource: the balance after the player's last request of ``tx`` in its replay ``ledger``.

    The last request is the newest one, of several at one time the one with the largest seq.
    """
    last = ledger.select("seq", "player_id", "balances").join(tx.select("seq", "created_at"), "seq") \
        .groupBy("player_id").agg(F.max_by("balances", F.struct("created_at", "seq")).alias("b"))
    pairs = last.select("player_id", F.explode(F.split(F.col("b"), ",")).alias("kv")).where(F.col("kv") != "")
    return pairs.select("player_id", F.split("kv", "=")[0].alias("resource_type"),
                        F.split("kv", "=")[1].cast("bigint").alias("quantity"))


def available_balances(balances: DataFrame, holds: DataFrame, as_of, hold_seconds: int = HOLD_SECONDS) -> DataFrame:
    """Balance less the resources held by prepared, unexpired transactions.

    ``holds(tx_id, player_id, state, resource_type, amount, created_at)``: a
    hold counts while its state is 'prepared' and it is younger than
    ``hold_seconds`` at ``as_of``; commit, abort or expiry release it.
    """
    live = holds.where((F.col("state") == "prepared") & (F.col("created_at") <= F.lit(as_of)) &
                       (F.col("created_at") > F.lit(as_of) - F.expr(f"INTERVAL {hold_seconds} SECONDS")))
    held = live.groupBy("player_id", "resource_type").agg(F.sum("amount").alias("held"))
    out = balances.join(held, ["player_id", "resource_type"], "full")
    return out.select("player_id", "resource_type", F.coalesce("quantity", F.lit(0)).alias("balance"),
                      F.coalesce("held", F.lit(0)).alias("held"),
                      (F.coalesce("quantity", F.lit(0)) - F.coalesce("held", F.lit(0))).alias("available"))


def xp_progression_from_extracts(spark, root: str) -> DataFrame:
    return xp_progression(xp_events_from_envelopes(_read(spark, root, "players"), _read(spark, root, "envelopes")))


def item_holdings_from_extracts(spark, root: str) -> DataFrame:
    return item_holdings(_read(spark, root, "player_actions"), _read(spark, root, "envelopes"))
