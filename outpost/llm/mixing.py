"""Choosing how often to repeat documents so that their sources reach target shares of the words.

A document may belong to several sources. Documents with the same set of sources are alike to the plan, so
it runs over those sets: a min-cost flow sends the words of each set to the quotas of its sources, where a
second use of a word costs more than a first and a third more than a second. The words that a set gives are
then taken from its documents in a seeded random order.
"""

from __future__ import annotations

import heapq
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpost.operators.ordering import prefix_sum
from outpost.session import reliable_checkpoint

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_USES = 2
SEED = 17
#: Runs of anything but a space and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE,
            most_uses: int = MOST_USES) -> dict[str | None, float]:
    """The words wanted from each source: ``share`` of all words by weight, at most ``most_uses`` times the source's size.

    Sources take the ``weights`` in turn, by code point and null last. What a source can't give is shared
    among the others by weight, until none is above its limit.
    """
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), cycle(weights)))
    got, left = {}, share * sum(sizes.values())
    while weight:
        unit = left / sum(weight.values())
        full = [s for s, w in weight.items() if w * unit >= most_uses * sizes[s]]
        if not full:
            return got | {s: w * unit for s, w in weight.items()}
        for s in full:
            got[s] = float(most_uses * sizes[s])
            left = max(0.0, left - got[s])
            del weight[s]
    return got


def route(supply: dict[tuple, int], quota: dict[str | None, int], most_uses: int = MOST_USES) -> dict[tuple, int]:
    """The words to take from each set of sources so that the quotas are met with the fewest repetitions.

    Successive cheapest paths over the sets and sources; the n-th use of a set's words costs n - 1 a word.
    """
    flow: dict[tuple, dict] = {p: {s: 0 for s in p} for p in supply}
    taken, missing = dict.fromkeys(supply, 0), dict(quota)
    while True:
        # Cheapest first: sets that still have unused words at the lowest price, then what others can hand over.
        best: dict = {}
        heap: list = []
        for i, (p, n) in enumerate(supply.items()):
            if n and taken[p] < most_uses * n:
                heapq.heappush(heap, (taken[p] // n, i, ("set", p), None))
        order, goal = len(supply), None
        while heap:
            cost, _, node, via = heapq.heappop(heap)
            if node in best:
                continue
            best[node] = via
            kind, x = node
            if kind == "source" and missing.get(x, 0) > 0:
                goal = node
                break
            reached = [("source", s) for s in x] if kind == "set" else [("set", p) for p in flow if flow[p].get(x, 0) > 0]
            for other in reached:
                if other not in best:
                    heapq.heappush(heap, (cost, order := order + 1, other, node))
        if goal is None:
            return taken
        path = [goal]
        while best[path[-1]] is not None:
            path.append(best[path[-1]])
        path.reverse()
        first, n = path[0][1], supply[path[0][1]]
        amount = min(missing[goal[1]], n - taken[first] % n,
                     *(flow[b[1]][a[1]] for a, b in zip(path, path[1:]) if a[0] == "source"))
        taken[first] += amount
        missing[goal[1]] -= amount
        for a, b in zip(path, path[1:]):
            if a[0] == "set":
                flow[a[1]][b[1]] += amount
            else:
                flow[b[1]][a[1]] -= amount


def mix(documents: DataFrame, id_column: str, size: str, sources: str, weights: tuple[float, ...] = WEIGHTS,
        share: float = TOTAL_SHARE, most_uses: int = MOST_USES, seed: int = SEED) -> tuple[DataFrame, dict]:
    """``documents`` with ``taken``, the words that the mix takes of each, and the target of each source.

    ``sources`` is a sorted array of names (null: one of them). Each set of sources gives its words in whole
    rounds over its documents and then from a random order that depends on id and ``seed`` alone; the last
    document of that order may give only some of its words, so that the sets give exactly what was planned.
    One row for each set of sources comes to the driver. The order is kept over slices of a set, not in one task.
    """
    sets = {tuple(r["sources"]): r["words"] for r in documents.groupBy(F.col(sources).alias("sources")).agg(F.sum(size).alias("words")).collect()}
    sizes: dict[str | None, int] = {}
    for names, words in sets.items():
        for s in names:
            sizes[s] = sizes.get(s, 0) + words
    wanted = targets(sizes, weights, share, most_uses)
    taken = route(sets, {s: round(t) for s, t in wanted.items()}, most_uses)
    plan = documents.sparkSession.createDataFrame([(i, list(p), taken[p] // max(n, 1), taken[p] % max(n, 1)) for i, (p, n) in enumerate(sets.items())],
                                                  "_set int, _names array<string>, _rounds long, _rest long")
    known = documents.join(F.broadcast(plan), F.col(sources).eqNullSafe(F.col("_names"))) \
        .withColumn("_draw", F.xxhash64(F.lit(seed), id_column))
    drawn = prefix_sum(known, ["_set"], ["_draw", id_column], size, "_upto")
    part = F.least(F.col(size), F.greatest(F.lit(0), F.col("_rest") - (F.col("_upto") - F.col(size))))
    return drawn.withColumn("taken", F.col("_rounds") * F.col(size) + part).drop("_set", "_names", "_rounds", "_rest", "_draw", "_upto"), wanted


def mix_documents(documents: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken for every row of ``documents``, whose sources get 3, 1, 2, 3, ... shares.

    Reads doc_id, text and source alone. A null text has no words and gives none; a null source is a source of
    its own. Rows that repeat an id are drawn one after the other. An empty table gives an empty result.
    """
    sized = reliable_checkpoint(documents.select(
        "doc_id", F.array(F.col("source").cast("string")).alias("sources"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    mixed, wanted = mix(sized, "doc_id", "size", "sources")
    totals = {r["source"]: r["words"] for r in sized.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("words")).collect()}
    known = documents.sparkSession.createDataFrame([(s, n, wanted[s]) for s, n in totals.items()], "source string, source_size long, target double")
    return mixed.join(F.broadcast(known), F.col("sources")[0].eqNullSafe(F.col("source"))) \
        .select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each of the ``documents`` under ``root`` the mix takes."""
    return mix_documents(spark.read.parquet(f"{root}/documents.parquet"))
