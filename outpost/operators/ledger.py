"""Replays of a resource ledger: an outcome for every request, and the stocks that it leaves.

Whether a spend succeeds depends on all earlier requests of its player, so an account is folded row by row. A player
with very many requests is cut into segments of time that are folded side by side. What holds at the start of a segment
is not known then, so each is first tried as if no stock could run out. A trial notes by how much the stocks at
its start may differ before any of its outcomes would change. Only segments for which they differ by more, or in
which a key turns out to have been used before, are tried again with what the segments before them left. The first segment
that is wrong always gets its true start, so the trials end with the outcomes of a replay from beginning to end.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outpost.operators.ordering import with_order_buckets
from outpost.session import reliable_checkpoint, ship_package

ORDER = ["created_at", "seq"]
#: Players with more requests than this are replayed in several segments.
SEGMENT_ROWS = 200_000
#: More units than any account can hold.
UNLIMITED = 2**60

OUTCOMES = ("seq long, idempotency_key string, player_id string, operation string, outcome string, balances string, "
            "created_at timestamp, moved string")
_TRIALS = "player_id string, segment int, kind string, name string, start string, end string, moved long, spare long, short long, listed boolean"


def _summed(amounts: Iterable | None) -> dict[str, int]:
    total: dict[str, int] = {}
    for entry in amounts if amounts is not None else ():
        total[entry["resource_type"]] = total.get(entry["resource_type"], 0) + int(entry["amount"] or 0)
    return total


class Account:
    """One player's stocks, with the keys that were applied and the spends that can still be refunded."""

    def __init__(self, unlisted: int = 0):
        self.unlisted = unlisted
        self.stocks: dict[str, int] = {}
        self.applied: set[str] = set()
        self.spends: dict[str, dict[str, int]] = {}
        self.refunded: set[str] = set()

    def covers(self, need: dict[str, int]) -> bool:
        return all(self.stocks.get(r, self.unlisted) >= q for r, q in need.items())

    def apply(self, key: str, operation: str, amounts: Iterable | None, compensates: str | None,
              remember: bool = True) -> tuple[str, dict[str, int]]:
        """The outcome of a request and the units that it moved. Keys that nothing names again need not be remembered."""
        if key in self.applied:
            return "already_applied", {}
        if operation == "gather":
            moved, sign = _summed(amounts), 1
        elif operation == "spend":
            moved, sign = _summed(amounts), -1
            if not self.covers(moved):
                return "rejected", {}
            if remember:
                self.spends[key] = moved
        elif operation == "refund":
            if compensates not in self.spends or compensates in self.refunded:
                return "rejected", {}
            moved, sign = self.spends[compensates], 1
            self.refunded.add(compensates)
        else:
            return "ignored", {}
        for r, q in moved.items():
            if sign > 0 or q or r in self.stocks:
                self.stocks[r] = self.stocks.get(r, self.unlisted) + sign * q
        if remember:
            self.applied.add(key)
        return "applied", moved

    def balances(self) -> str:
        return ",".join(f"{r}={self.stocks[r]}" for r in sorted(self.stocks))

    def key_state(self, key: str) -> str | None:
        """What is known of a key, as text; None if it was never applied."""
        return json.dumps([self.spends.get(key), key in self.refunded], sort_keys=True) if key in self.applied else None

    def restore_key(self, key: str, state: str) -> None:
        spend, refunded = json.loads(state)
        self.applied.add(key)
        if spend is not None:
            self.spends[key] = spend
        if refunded:
            self.refunded.add(key)

    def restore(self, kind: str, name: str, value: str) -> None:
        if kind == "stock":
            self.stocks[name] = int(value)
        else:
            self.restore_key(name, value)


class Trial(Account):
    """An account from an assumed start that notes how far its outcomes depend on it."""

    def __init__(self, unlisted: int):
        super().__init__(unlisted)
        self.spare: dict[str, int] = {}
        self.short: dict[str, int] = {}
        self.start_stocks: dict[str, int] = {}
        self.start_keys: dict[str, str | None] = {}
        self.listed: set[str] = set()

    def restore(self, kind: str, name: str, value: str) -> None:
        super().restore(kind, name, value)
        if kind == "stock":
            self.start_stocks[name] = int(value)

    def covers(self, need: dict[str, int]) -> bool:
        missing = {r: q - self.stocks.get(r, self.unlisted) for r, q in need.items()}
        worst = max(missing, key=missing.get, default=None)
        if worst is not None and missing[worst] > 0:
            self.short[worst] = min(self.short.get(worst, UNLIMITED), missing[worst] - 1)
            return False
        for r, m in missing.items():
            self.spare[r] = min(self.spare.get(r, UNLIMITED), -m)
        return True

    def apply(self, key, operation, amounts, compensates, remember=True):
        outcome, moved = super().apply(key, operation, amounts, compensates, remember)
        # Stocks that the start lists may owe that to a trial that is wrong; these are listed by this segment itself.
        self.listed.update(r for r, q in moved.items() if q or operation != "spend")
        return outcome, moved

    def mention(self, key: str | None) -> None:
        if key is not None and key not in self.start_keys:
            self.start_keys[key] = self.key_state(key)

    def findings(self) -> Iterator[tuple]:
        yield "segment", None, None, None, 0, 0, 0, False
        for r in self.stocks.keys() | self.spare.keys() | self.short.keys():
            start = self.start_stocks.get(r, self.unlisted)
            yield ("stock", r, str(start), None, self.stocks.get(r, start) - start, self.spare.get(r, UNLIMITED), self.short.get(r, UNLIMITED), r in self.listed)
        for key, state in self.start_keys.items():
            yield "key", key, state, self.key_state(key), 0, 0, 0, False


def _replayed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Outcomes of requests sorted by player, segment and time; what holds at a segment's start comes before its requests."""
    segment, account = None, Account()
    for pdf in batches:
        done = []
        for row in pdf.itertuples(index=False):
            if (row.player_id, row.segment) != segment:
                segment, account = (row.player_id, row.segment), Account()
            if row.kind is not None:
                account.restore(row.kind, row.name, row.value)
                continue
            outcome, moved = account.apply(row.idempotency_key, row.operation, row.amounts, row.compensates, bool(row.track))
            done.append((outcome, account.balances(), json.dumps(moved) if moved else None))
        requests = pdf[pdf["kind"].isna()]
        outcomes = pd.DataFrame(done, columns=["outcome", "balances", "moved"], index=requests.index, dtype=object)
        yield pd.concat([requests[["seq", "idempotency_key", "player_id", "operation", "created_at"]].astype({"seq": "int64"}), outcomes], axis=1)


def _tried(unlisted: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in _TRIALS.split(", ")]
        segment, trial = None, None
        for pdf in batches:
            found = []
            for row in pdf.itertuples(index=False):
                if (row.player_id, row.segment) != segment:
                    if trial:
                        found += [(*segment, *f) for f in trial.findings()]
                    segment, trial = (row.player_id, row.segment), Trial(unlisted)
                if row.kind is not None:
                    trial.restore(row.kind, row.name, row.value)
                    continue
                if row.track:
                    trial.mention(row.idempotency_key)
                if row.operation == "refund":
                    trial.mention(row.compensates)
                trial.apply(row.idempotency_key, row.operation, row.amounts, row.compensates, bool(row.track))
            yield pd.DataFrame(found, columns=names)
        if trial:
            yield pd.DataFrame([(*segment, *f) for f in trial.findings()], columns=names)
    return run


def tracked_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``track``: their key repeats, or a refund names it.

    One aggregate over the keys and the refunds' ``compensates`` decides it,
    then a join brings the flag back to the requests.
    """
    keys = requests.select(F.col("idempotency_key").alias("k"), F.lit(1).alias("n"), F.lit(False).alias("named"))
    named = requests.where(F.col("operation") == F.lit("refund")).where(F.col("compensates").isNotNull()) \
        .select(F.col("compensates").alias("k"), F.lit(0).alias("n"), F.lit(True).alias("named"))
    info = keys.unionByName(named).groupBy("k").agg(
        ((F.sum("n") > 1) | F.bool_or("named")).alias("track"))
    return requests.join(info.withColumnRenamed("k", "idempotency_key"), "idempotency_key", "left") \
        .withColumn("track", F.coalesce("track", F.lit(False)))


def _in_order(requests: DataFrame, starts: DataFrame | None, partitions: int) -> DataFrame:
    """Requests dealt out by player and segment, each segment led by what holds at its start."""
    if starts is None:
        rows = requests.withColumns({c: F.lit(None).cast("string") for c in ("kind", "name", "value")})
    else:
        rows = requests.unionByName(starts, allowMissingColumns=True)
    # By a hash of their own: a union of inputs that are dealt out by the plain columns may skip this shuffle and leave a segment in two parts.
    return rows.repartition(partitions, F.xxhash64("player_id", "segment")) \
        .sortWithinPartitions("player_id", "segment", F.col("kind").isNull(), *ORDER)


def _starts(trials: DataFrame) -> DataFrame:
    """What the latest trials of all earlier segments leave for each segment, and whether its own trial still ``holds``."""
    earlier = lambda *by: Window.partitionBy(*by).orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    keys = trials.where("kind = 'key'").withColumn("value", F.lag("end").over(Window.partitionBy("player_id", "name").orderBy("segment"))) \
        .withColumn("holds", F.col("value").eqNullSafe(F.col("start")))
    stocks = trials.where("kind = 'stock'")
    # A stock also has to pass through segments that don't touch it.
    grid = trials.select("player_id", "segment").distinct().join(stocks.select("player_id", "name").distinct(), "player_id")
    passed = grid.join(stocks, ["player_id", "segment", "name"], "left").withColumns({
        "units": F.coalesce(F.sum("moved").over(earlier("player_id", "name")), F.lit(0)),
        "known": F.coalesce(F.max("listed").over(earlier("player_id", "name")), F.lit(False))})
    change = F.col("units") - F.col("start").cast("long")
    stocks = passed.withColumn("holds", F.coalesce((change >= -F.col("spare")) & (change <= F.col("short")), F.lit(True))) \
        .withColumn("value", F.when(F.col("known"), F.col("units").cast("string"))).withColumn("kind", F.lit("stock"))
    columns = ["player_id", "segment", "kind", "name", "value", "holds"]
    return keys.select(columns).unionByName(stocks.select(columns))


def _settled_starts(requests: DataFrame, partitions: int) -> DataFrame:
    """What holds at the start of every segment of ``requests``, tried until no trial contradicts those before it."""
    trials = reliable_checkpoint(_in_order(requests, None, partitions).mapInPandas(_tried(UNLIMITED), _TRIALS))
    while True:
        starts = reliable_checkpoint(_starts(trials))
        wrong = starts.where(~F.col("holds")).select("player_id", "segment").distinct()
        known = starts.where("value IS NOT NULL").drop("holds")
        if wrong.isEmpty():
            return known
        at = ["player_id", "segment"]
        again = _in_order(requests.join(wrong, at, "left_semi"), known.join(wrong, at, "left_semi"), partitions)
        trials = reliable_checkpoint(trials.join(wrong, at, "left_anti").unionByName(again.mapInPandas(_tried(0), _TRIALS)))


def replayed_ledger(requests: DataFrame, partitions: int | None = None, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Outcome and balances after every request, replayed per player in request order.

    Gathers credit in full; a spend debits all or nothing and a rejected key
    stays unused; a refund credits the named spend of the same player once;
    a key that was applied makes later rows 'already_applied'; other
    operations are 'ignored'. Balances list every resource ever credited,
    zeros kept, as 'resource=quantity' sorted by resource. ``moved`` is a JSON
    object of the units that an applied request credited or debited. Players with more
    than ``segment_rows`` requests are spread over tasks.
    """
    spark = requests.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = tracked_requests(requests.select("seq", "idempotency_key", "player_id", "operation", "amounts", "compensates", "created_at"))
    busy = requests.groupBy("player_id").agg(F.count("*").alias("n")).where(F.col("n") > segment_rows).where("player_id IS NOT NULL")
    most = busy.agg(F.sum("n")).first()[0]
    whole = rows.withColumn("segment", F.lit(0))
    if most is None:
        return _in_order(whole, None, n).mapInPandas(_replayed, OUTCOMES)
    busy = reliable_checkpoint(busy.select("player_id"))
    split = with_order_buckets(rows.join(busy, "player_id", "left_semi"), "created_at", min(n, most // segment_rows + 1))
    split = reliable_checkpoint(split.withColumnRenamed("_bucket", "segment"))
    both = whole.join(busy, "player_id", "left_anti").unionByName(split)
    return _in_order(both, _settled_starts(split, n), n).mapInPandas(_replayed, OUTCOMES)
