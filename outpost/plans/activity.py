"""Who comes back, and which player or service holds most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpost.functions import columns as C
from outpost.operators.ordering import prefix_sum
from outpost.sources.tables import read_table


def player_retention(players: DataFrame, actions: DataFrame, attempts: DataFrame, rosters: DataFrame) -> DataFrame:
    """Per registration day and later day with any activity: how many of its players are active on that day.

    A player is active by an action, an exam attempt or a joined session. The players' days are joined by id
    once; what is left to combine is a table of days.
    """
    days = actions.select("player_id", C.utc_day("started_at").alias("day")) \
        .unionByName(attempts.select("player_id", C.utc_day("started_at").alias("day"))) \
        .unionByName(rosters.select("player_id", C.utc_day("joined_at").alias("day"))).distinct()
    registered = players.select(F.col("id").alias("player_id"), C.utc_day("created_on_utc").alias("cohort")).distinct()
    observed = days.select("day").where(F.col("day").isNotNull()).distinct()
    newest = observed.agg(F.max("day")).first()[0]
    cohorts = registered.groupBy("cohort").agg(F.count("*").alias("registered")).where(F.col("cohort") <= F.lit(newest).cast("date")) \
        .withColumn("day", F.explode(F.sequence("cohort", F.lit(newest).cast("date")))).join(observed, "day", "left_semi")
    active = registered.join(days, "player_id").groupBy("cohort", "day").agg(F.count("*").alias("active"))
    came = F.coalesce("active", F.lit(0))
    return cohorts.join(active, ["cohort", "day"], "left").select(
        "cohort", F.date_diff("day", "cohort").alias("days_after"), "registered", came.alias("active"), (came / F.col("registered")).alias("retention"))


PLAYER_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT player_id, CAST(timezone('UTC', moment) AS DATE) AS day FROM (
    SELECT player_id, started_at AS moment FROM player_actions
    UNION ALL SELECT player_id, started_at FROM attempts
    UNION ALL SELECT player_id, joined_at FROM session_players)
), p AS (SELECT DISTINCT id, CAST(timezone('UTC', created_on_utc) AS DATE) AS cohort FROM players
), c AS (SELECT cohort, count(*) AS registered FROM p GROUP BY 1
), n AS (SELECT cohort, day, count(*) AS active FROM p JOIN a ON a.player_id = p.id GROUP BY 1, 2)
SELECT c.cohort, (d.day - c.cohort)::INTEGER AS days_after, registered, coalesce(active, 0) AS active,
       coalesce(active, 0) / registered AS retention
FROM c JOIN (SELECT DISTINCT day FROM a) d ON d.day >= c.cohort
LEFT JOIN n ON n.cohort = c.cohort AND n.day = d.day
"""


def hottest_key(rows: DataFrame, key: str, source: str) -> DataFrame:
    """The value of ``key`` with the most rows (the smallest on ties) and its share; no row for an empty table."""
    sizes = rows.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("n"))
    hot = sizes.agg(F.min(F.struct((-F.col("n")).alias("fewer"), "key")).alias("hot"), F.sum("n").alias("total_rows")).where("total_rows > 0")
    return hot.select(F.lit(source).alias("source"), F.col("hot.key").alias("hot_key"), (-F.col("hot.fewer")).alias("hot_rows"), "total_rows",
                      (-F.col("hot.fewer") / F.col("total_rows")).alias("share"))


def hot_key_shares(requests: DataFrame, actions: DataFrame, samples: DataFrame) -> DataFrame:
    """How much of the ledger, the actions and the samples belongs to one player or job, to size skew handling."""
    return hottest_key(requests, "player_id", "resource_transactions") \
        .unionByName(hottest_key(actions, "player_id", "player_actions")) \
        .unionByName(hottest_key(samples, "job", "samples"))


HOT_KEY_SHARES_SQL = """
WITH k AS (
  SELECT 'resource_transactions' AS source, player_id AS key FROM resource_transactions
  UNION ALL SELECT 'player_actions', player_id FROM player_actions
  UNION ALL SELECT 'samples', job FROM samples
), n AS (SELECT source, key, count(*) AS n FROM k GROUP BY 1, 2)
SELECT source, first(key ORDER BY n DESC, key) AS hot_key, max(n) AS hot_rows, sum(n)::BIGINT AS total_rows,
       max(n) / sum(n) AS share
FROM n GROUP BY 1
"""


def peak_busy_players(actions: DataFrame) -> DataFrame:
    """Per UTC hour: most players busy at one moment, the first such moment, and the seconds that all players spent busy.

    A player is busy while any action runs. Starts and ends of actions are counted up and down, first for each player and
    then for all, by running sums that spread a busy player, and the whole time line, over tasks.
    """
    second, hour = 1_000_000, 3_600_000_000
    start = F.unix_micros("started_at")
    runs = actions.where("duration_seconds > 0").select("player_id", F.explode(F.array(
        F.struct(start.alias("t"), F.lit(1).alias("change")),
        F.struct((start + F.col("duration_seconds").cast("long") * second).alias("t"), F.lit(-1).alias("change")))).alias("e")).select("player_id", "e.*")
    changes = runs.groupBy("player_id", "t").agg(F.sum("change").alias("change")).where("change <> 0")
    running = prefix_sum(changes, ["player_id"], ["t"], "change", "running")
    busy = running.select("t", ((F.col("running") > 0).cast("long") - (F.col("running") > F.col("change")).cast("long")).alias("change"))
    # Each hour gets a point of its own at its start, so that no level reaches over the end of an hour.
    span = busy.agg(F.min("t").alias("first"), F.max("t").alias("last"))
    hours = span.where("first IS NOT NULL").select(F.explode(F.sequence(F.expr(f"first div {hour}"), F.expr(f"last div {hour}"))).alias("h"))
    points = busy.unionByName(hours.select((F.col("h") * hour).alias("t"), F.lit(0).cast("long").alias("change"))) \
        .groupBy("t").agg(F.sum("change").alias("change")).withColumn("all", F.lit(0))
    level = prefix_sum(points, ["all"], ["t"], "change", "busy").withColumn("h", F.expr(f"t div {hour}"))
    # A player busy from t on adds the time from t to the end of the hour; one no longer busy takes it away again.
    at_start = F.col("t") == F.col("h") * hour
    added = F.when(at_start, F.col("busy")).otherwise(F.col("change")) * ((F.col("h") + 1) * hour - F.col("t"))
    return level.groupBy("h").agg(F.max(F.struct("busy", (-F.col("t")).alias("before"))).alias("top"), F.sum(added).alias("micros")).where("top.busy > 0") \
        .select(F.timestamp_micros(F.col("h") * hour).alias("hour"), F.col("top.busy").alias("peak"),
                F.timestamp_micros(-F.col("top.before")).alias("peak_at"), (F.col("micros") / second).alias("busy_seconds"))


def peak_busy_players_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    return peak_busy_players(read_table(spark, root, "player_actions"))


def player_retention_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    return player_retention(*(read_table(spark, root, t) for t in ("players", "player_actions", "attempts", "session_players")))


def hot_key_shares_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    return hot_key_shares(*(read_table(spark, root, t) for t in ("resource_transactions", "player_actions", "samples")))
