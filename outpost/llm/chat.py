"""Writes conversations in a chat format after repairing their roles at the least cost.

A legal conversation may begin with a system message and then goes from user to assistant and back, ending with the
assistant. Where the turns of a conversation break that order, a turn may be merged into the one before, be given
another role, or have an empty message put before it. The cheapest way is found over the states of the order.

The state before a turn is all that its future depends on. So the turns of a conversation are cut into blocks, each
block finds its cheapest way from every state to every other, the few costs of a conversation's blocks are
joined in order, and each block then reads off its own part. No task has to hold a whole conversation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outpost.operators.ordering import sequence_number
from outpost.session import reliable_checkpoint, ship_package

#: The last message so far, from "none yet" on, and what may follow it.
STATES = ("start", "system", "user", "assistant")
FOLLOWS = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, INSERT, RELABEL, NAME_MISSING = 1.0, 3.0, 2.0, 0.5
#: Other names of the roles.
ALIASES = {"human": "user", "prompter": "user", "customer": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant", "ai": "assistant", "developer": "system"}
BEGIN, END = "<|im_start|>{role}\n", "<|im_end|>\n"
BLOCK = 1024


def _between(state: str, role: str) -> tuple[str, ...] | None:
    """The empty messages that let ``role`` follow ``state``, the fewest; None if none do."""
    paths = [(state, ())]
    for here, put in paths:
        if role in FOLLOWS[here]:
            return put
        if len(put) < 2:
            paths += [(x, (*put, x)) for x in FOLLOWS[here] if x != "system"]
    return None


def _step(state: str, role: str) -> tuple[float, bool, tuple[str, ...]] | None:
    """The cheapest way to put a turn of ``role`` after ``state``: (cost, whether it is merged, empty messages before it)."""
    put = _between(state, role)
    ways = [(MERGE, True, ())] * (state == role) + ([] if put is None else [(INSERT * len(put), False, put)])
    return min(ways, default=None)


STEPS = {(state, role): step for state in STATES for role in STATES[1:] if (step := _step(state, role))}
#: What a conversation lacks at its end.
CLOSING = {s: () if s == "assistant" else (*_between(s, "assistant"), "assistant") for s in STATES}


def _cost(given: str | None, role: str) -> float:
    return 0.0 if given == role else NAME_MISSING if given not in STATES[1:] else RELABEL


def _ways(roles: list[str | None], start: str) -> tuple[dict[str, float], list[dict[str, tuple]]]:
    """The least cost of ending in each state, and for each turn how its states were reached."""
    costs, steps = {start: 0.0}, []
    for given in roles:
        reached: dict[str, tuple] = {}
        for before in sorted(costs):
            for role in STATES[1:]:
                if step := STEPS.get((before, role)):
                    total = costs[before] + step[0] + _cost(given, role)
                    if role not in reached or total < reached[role][0]:
                        reached[role] = (total, before, *step[1:])
        steps.append(reached)
        costs = {role: way[0] for role, way in reached.items()}
    return costs, steps


def block_costs(roles: list[str | None]) -> list[list[float]]:
    """By state before and after the block, the least cost of its turns."""
    return [[costs.get(after, math.inf) for after in STATES] for before in STATES for costs in [_ways(roles, before)[0]]]


def joined(blocks: list[list[list[float]]]) -> list[tuple[str, str]]:
    """The state before and after each block on the cheapest way through all of them, the missing end included."""
    best, back = {"start": 0.0}, []
    for costs in blocks:
        reached = {after: min((best[s] + costs[STATES.index(s)][i], s) for s in best) for i, after in enumerate(STATES)}
        reached = {after: way for after, way in reached.items() if way[0] < math.inf}
        back.append({after: before for after, (_, before) in reached.items()})
        best = {after: cost for after, (cost, _) in reached.items()}
    state, out = min(best, key=lambda s: (best[s] + INSERT * len(CLOSING[s]), s)), []
    for before in reversed(back):
        out.append((before[state], state))
        state = before[state]
    return out[::-1]


def block_repair(roles: list[str | None], before: str, after: str) -> list[tuple[str, bool, tuple[str, ...]]]:
    """For each turn its role, whether it is merged into the message before, and the empty messages put before it."""
    state, out = after, []
    for reached in reversed(_ways(roles, before)[1]):
        _, earlier, merged, put = reached[state]
        out.append((state, merged, put))
        state = earlier
    return out[::-1]


def repair_roles(roles: list[str | None]) -> list[tuple[str, bool, tuple[str, ...]]]:
    """``block_repair`` of a whole conversation."""
    return block_repair(roles, *joined([block_costs(roles)])[0]) if roles else []


def escaped(text: str) -> Column:
    """``text`` with a backslash put into each marker of the format, so that a text can't begin or end a turn.

    Escaped markers get one more; taking one out of each gives the text back.
    """
    return F.regexp_replace(text, r"<(\\*)\|(im_start|im_end)\|>", r"<$1\\|$2|>")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, position, turn, role, given_role, merged, inserted and rendered for every row of ``conversations``.

    ``rendered`` of a conversation's rows, by position, is the conversation in chat format. Rows are ordered by turn, then
    role and text, nulls first; repeated turns all count. Reads conv_id, turn, role and text alone. Roles are
    compared in lower case; a null or unknown role is named as fits best. A null text is empty; markers in texts are escaped. Rows without a conv_id
    are a conversation of their own. An empty table gives an empty result.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    role = F.lower(F.trim(F.col("role").cast("string")))
    names = F.create_map(*[F.lit(x) for pair in ALIASES.items() for x in pair])
    rows = conversations.select("conv_id", "turn", F.coalesce(F.try_element_at(names, role), role).alias("given_role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .withColumn("_conv", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    turns = reliable_checkpoint(sequence_number(rows, ["_conv"], ["turn", "given_role", "text"], "position")
                                .withColumn("_block", F.floor((F.col("position") - 1) / BLOCK)))
    # At most BLOCK roles in a row, without their texts.
    blocks = turns.groupBy("_conv", "_block").agg(F.sort_array(F.collect_list(F.struct("position", "given_role"))).alias("turns")) \
        .select("_conv", "_block", F.col("turns.given_role").alias("roles"))

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch({"_conv": b.column("_conv"), "_block": b.column("_block"), "costs": pa.array([block_costs(r) for r in b.column("roles").to_pylist()], pa.list_(pa.list_(pa.float64())))})

    def ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch({"_conv": b.column("_conv"), "ways": pa.array([[{"before": x, "after": y} for x, y in joined(c)] for c in b.column("costs").to_pylist()], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("merged", pa.bool_()), ("inserted", pa.list_(pa.string()))]))
        for b in batches:
            plans = [[{"role": r, "merged": m, "inserted": list(put)} for r, m, put in block_repair(roles, x, y)] for roles, x, y in zip(*(b.column(c).to_pylist() for c in ("roles", "before", "after")))]
            yield pa.record_batch({"_conv": b.column("_conv"), "_block": b.column("_block"), "last": b.column("last"), "plan": pa.array(plans, kind)})

    way = blocks.mapInArrow(costs, "_conv string, _block long, costs array<array<double>>") \
        .groupBy("_conv").agg(F.sort_array(F.collect_list(F.struct("_block", "costs"))).alias("blocks")).select("_conv", F.col("blocks.costs").alias("costs")) \
        .mapInArrow(ways, "_conv string, ways array<struct<before string, after string>>") \
        .select("_conv", F.size("ways").alias("n"), F.posexplode("ways").alias("_block", "way"))
    plans = blocks.join(way.withColumn("_block", F.col("_block").cast("long")), ["_conv", "_block"]) \
        .select("_conv", "_block", "roles", "way.before", "way.after", (F.col("_block") == F.col("n") - 1).alias("last")) \
        .mapInArrow(repaired, "_conv string, _block long, last boolean, plan array<struct<role string, merged boolean, inserted array<string>>>") \
        .select("_conv", F.posexplode("plan").alias("_at", "own"), "_block", (F.col("last") & (F.col("_at") == F.size("plan") - 1)).alias("_ends")) \
        .select("_conv", (F.col("_block") * BLOCK + F.col("_at") + 1).alias("position"), "own.*", "_ends")

    begin = lambda r: F.concat(F.lit(BEGIN.split("{role}")[0]), r, F.lit(BEGIN.split("{role}")[1]))
    empty = lambda roles: F.array_join(F.transform(roles, lambda r: F.concat(begin(r), F.lit(END))), "")
    closing = F.create_map(*[x for s, put in CLOSING.items() for x in (F.lit(s), F.array(*[F.lit(r) for r in put]).cast("array<string>"))])
    # A message is closed by whatever comes after it, as the next turn may still be merged into it.
    opened = F.when(F.col("merged"), F.lit("\n")).otherwise(F.concat(F.when(F.col("position") > 1, F.lit(END)).otherwise(F.lit("")), empty(F.col("inserted")), begin(F.col("role"))))
    closed = F.when(F.col("_ends"), F.concat(F.lit(END), empty(closing[F.col("role")]))).otherwise(F.lit(""))
    return turns.join(plans, ["_conv", "position"]).select(
        "conv_id", "position", "turn", "role", "given_role", "merged", "inserted", F.concat(opened, escaped("text"), closed).alias("rendered"))


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The ``conversations`` under ``root`` in chat format."""
    return format_conversations(spark.read.parquet(f"{root}/conversations.parquet"))
