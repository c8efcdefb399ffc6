"""Distributed-transaction and saga outcomes reconstructed from their logs.

``tx_log(tx_id, participant, vote, ack, created_at, voted_at)`` has one row
per participant of a two-phase commit; ``step_log(saga_id, saga, step,
position, state, ts)`` has one row per state change of a saga step. Both
are grouped by transaction or saga only, which are small groups.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VOTE_TIMEOUT_SECONDS = 30


def transaction_outcomes(tx_log: DataFrame, as_of: _dt.datetime,
                         timeout_seconds: int = VOTE_TIMEOUT_SECONDS) -> DataFrame:
    """Decision per transaction: commit only if every participant voted commit in time.

    One abort vote settles a transaction at once; a vote that is late or still missing after the
    timeout aborts it. ``undecided`` flags those that the timeout had to end for want of a vote; ``unacknowledged`` flags decided transactions with
    a participant that has not acknowledged.
    """
    deadline = F.col("created_at") + F.expr(f"INTERVAL {timeout_seconds} SECONDS")
    in_time = F.col("voted_at").isNotNull() & (F.col("voted_at") <= deadline)
    per = tx_log.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("participants"),
        F.count_if((F.col("vote") == "commit") & in_time).alias("commit_votes"),
        F.count_if(F.col("vote").isNull()).alias("missing_votes"),
        F.count_if(F.col("vote") == "abort").alias("abort_votes"),
        F.count_if(F.col("ack").isNull()).alias("missing_acks"),
        F.min("created_at").alias("created_at"))
    committed = F.col("commit_votes") == F.col("participants")
    waited = F.lit(as_of) >= F.col("created_at") + F.expr(f"INTERVAL {timeout_seconds} SECONDS")
    decision = F.when(committed, F.lit("commit")).when(
        waited | (F.col("missing_votes") == 0) | (F.col("abort_votes") > 0), F.lit("abort"))
    return per.select("tx_id", F.col("participants").cast("bigint"), "created_at",
                      decision.alias("decision"),
                      ((F.col("missing_votes") > 0) & (F.col("abort_votes") == 0) & waited).alias("undecided"),
                      (decision.isNotNull() & (F.col("missing_acks") > 0)).alias("unacknowledged"))


def saga_outcomes(step_log: DataFrame) -> DataFrame:
    """Saga state from the latest state of each step, with compensation checks.

    A saga is 'completed' when every step's latest state is completed,
    'compensated' when a step failed (itself compensated since or not) and every
    step before it was compensated, 'compensation_missing' when a step failed and some earlier
    completed step was not compensated, else 'running'. ``out_of_order``
    counts compensations that did not run in reverse step order.
    """
    latest = step_log.groupBy("saga_id", "saga", "step", "position").agg(
        F.max_by("state", "ts").alias("state"), F.max(F.col("state") == "failed").alias("failed"))
    failed_at = F.min(F.when(F.col("failed"), F.col("position")))
    per = latest.groupBy("saga_id", "saga").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(F.col("state") == "completed").alias("completed"),
        failed_at.alias("failed_position"),
        F.collect_list(F.struct("position", "state")).alias("states"))
    missing = F.size(F.filter("states", lambda s: (s["position"] < F.col("failed_position"))
                              & (s["state"] != "compensated")))
    comp = step_log.where(F.col("state") == "compensated")
    w = Window.partitionBy("saga_id").orderBy("ts", F.col("position").desc())
    comp = comp.withColumn("prev_pos", F.lag("position").over(w))
    disorder = comp.groupBy("saga_id").agg(F.count_if(F.col("position") > F.col("prev_pos")).alias("out_of_order"))
    state = (F.when(F.col("completed") == F.col("steps"), F.lit("completed"))
             .when(F.col("failed_position").isNull(), F.lit("running"))
             .when(missing == 0, F.lit("compensated"))
             .otherwise(F.lit("compensation_missing")))
    return per.join(disorder, "saga_id", "left").select(
        "saga_id", "saga", F.col("steps").cast("bigint"), state.alias("state"),
        F.when(F.col("failed_position").isNotNull(), missing).otherwise(F.lit(0)).cast("bigint")
        .alias("missing_compensations"),
        F.coalesce("out_of_order", F.lit(0)).cast("bigint").alias("out_of_order"))
