"""Reports over the warehouse and the service extracts, and the set-based seed loads.

Each report is a function of DataFrames. The SQL constants beside them state
the same result in plain SQL over the extracts (registered as views under
their table names) and are used by the tests as an independent statement of
what each report returns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpost.functions import columns as C
from outpost.operators.merge import backfill_missing, earliest_per_group, with_every
from outpost.plans import warehouse as W
from outpost.sources.tables import read_table

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


# ------------------------------------------------------------ gathered per player and day

def gathered_per_player_day(facts: DataFrame, dim_player: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Gathered resources per calendar day and username, newest day first, then largest total.

    ``facts`` are resource-transaction facts; only operation 'gather' counts.
    Two players with the same username share a row. The calendar is small and
    of fixed size, so it is broadcast; the player join is left to adaptive
    execution, which splits a hot player's partition.
    """
    gathers = facts.where(F.col("operation") == F.lit("gather")).select("date_key", "player_id", "amount_gathered")
    joined = (gathers
              .join(dim_player.select("player_id", "username"), "player_id", "inner")
              .join(F.broadcast(dim_date.select("date_key", "date")), "date_key", "inner"))
    return (joined.groupBy("date", "username")
            .agg(F.sum("amount_gathered").cast("bigint").alias("total"))
            .orderBy(F.col("date").desc(), F.col("total").desc()))


def gathered_per_player_day_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    tx = read_table(spark, root, "resource_transactions",
                    ["seq", "idempotency_key", "player_id", "operation", "result", "created_at"])
    players = read_table(spark, root, "players", ["id", "username", "nickname", "group_name", "xp",
                                                  "created_on_utc"])
    return gathered_per_player_day(W.build_fact_resource_transaction(tx), W.build_dim_player(players),
                                   W.build_dim_date(spark))


# Shared pieces of the SQL statements of these reports.
_FACT_TX_SQL = """
fact_tx AS (
  SELECT idempotency_key, player_id, operation, created_at,
         CAST(strftime(timezone('UTC', created_at), '%Y%m%d') AS INTEGER) AS date_key,
         CASE WHEN operation = 'gather'
              THEN coalesce(CAST(trunc(TRY_CAST(json_extract_string(result, '$.gathered') AS DOUBLE)) AS INTEGER), 0)
              ELSE 0 END AS amount_gathered
  FROM (SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY seq DESC) AS rn
        FROM resource_transactions) WHERE rn = 1
)"""

GATHERED_PER_PLAYER_DAY_SQL = f"""
WITH {_FACT_TX_SQL}
SELECT CAST(timezone('UTC', f.created_at) AS DATE) AS date, p.username,
       CAST(sum(f.amount_gathered) AS BIGINT) AS total
FROM fact_tx f JOIN players p ON f.player_id = p.id
WHERE f.operation = 'gather'
  AND CAST(timezone('UTC', f.created_at) AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2
ORDER BY 1 DESC, 3 DESC
"""


# ------------------------------------------------------------ exam pass rate

def exam_pass_rate(attempts: DataFrame) -> DataFrame:
    """Per stored category, over attempts not 'in_progress': count, pass percent and mean grade."""
    done = attempts.where(~F.col("status").eqNullSafe(F.lit("in_progress")))
    agg = done.groupBy("course_category").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(C.status_flag("status", "passed")).alias("passed"),
        F.sum("grade").alias("grade_sum"),
        F.count("grade").alias("grade_n"),
    )
    pass_rate = C.round_half_up(F.col("passed") * F.lit(100) / F.col("attempts"), 1)
    avg_grade = F.when(F.col("grade_n") > 0,
                       C.round_half_up(F.col("grade_sum").cast("decimal(38,10)") / F.col("grade_n"), 1))
    return agg.select(
        "course_category", F.col("attempts").cast("bigint"),
        pass_rate.cast("double").alias("pass_rate"), avg_grade.cast("double").alias("avg_grade"),
    ).orderBy("course_category")


EXAM_PASS_RATE_SQL = """
SELECT course_category, count(*)::BIGINT AS attempts,
       round(100.0 * count(*) FILTER (WHERE status = 'passed') / count(*), 1)::DOUBLE AS pass_rate,
       round(avg(grade::DECIMAL(18,6)), 1)::DOUBLE AS avg_grade
FROM attempts WHERE status IS DISTINCT FROM 'in_progress'
GROUP BY course_category ORDER BY course_category
"""


# ------------------------------------------------------------ actions by weekday

def actions_by_weekday(action_facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count and rounded mean duration per weekday and decoded action type, every status."""
    joined = action_facts.select("date_key", "action_type", "duration_seconds") \
        .join(F.broadcast(dim_date.select("date_key", "weekday")), "date_key", "inner")
    agg = joined.groupBy("weekday", "action_type").agg(
        F.count(F.lit(1)).alias("actions"),
        F.sum("duration_seconds").alias("dur_sum"),
    )
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday"))
    return agg.select(
        "weekday", "action_type", F.col("actions").cast("bigint"),
        C.round_half_up(F.col("dur_sum").cast("decimal(38,10)") / F.col("actions"), 0)
        .cast("bigint").alias("avg_duration"),
    ).orderBy(order, F.col("actions").desc())


def actions_by_weekday_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    actions = read_table(spark, root, "player_actions")
    return actions_by_weekday(W.build_fact_player_action(actions), W.build_dim_date(spark))


ACTIONS_BY_WEEKDAY_SQL = """
WITH a AS (
  SELECT CAST(timezone('UTC', started_at) AS DATE) AS d,
         CASE action_type WHEN 0 THEN 'chop' WHEN 1 THEN 'scavenge' WHEN 2 THEN 'clear'
              WHEN 3 THEN 'barricade' WHEN 4 THEN 'repair' WHEN 5 THEN 'upgrade' ELSE 'unknown' END AS action_type,
         duration_seconds
  FROM player_actions
)
SELECT dayname(d) AS weekday, action_type, count(*)::BIGINT AS actions,
       round(avg(duration_seconds::DECIMAL(18,6)), 0)::BIGINT AS avg_duration
FROM a WHERE d BETWEEN DATE '2025-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2 ORDER BY isodow(any_value(d)), actions DESC
"""


# ------------------------------------------------------------ latest runs

def latest_runs(etl_runs: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest refresh runs with status, rows per table and errors (a top-n report)."""
    return etl_runs.orderBy(F.col("run_id").desc()).limit(n)


# ------------------------------------------------------------ answer key

def parse_questions(questions: str | F.Column = "questions") -> F.Column:
    """Question array of an exam's JSON text; null text gives an empty array."""
    schema = "array<struct<id:string,text:string,options:array<string>,correctOptionId:string>>"
    col = F.col(questions) if isinstance(questions, str) else questions
    return F.coalesce(F.from_json(col, schema), F.array().cast(schema))


def answer_key(exams: DataFrame) -> DataFrame:
    """Per exam: 'id=option' pairs sorted by question id, and the question count."""
    qs = parse_questions("questions")
    pairs = F.transform(
        F.array_sort(F.transform(qs, lambda q: F.struct(q["id"].alias("id"), q["correctOptionId"].alias("c")))),
        lambda p: F.concat(p["id"], F.lit("="), F.coalesce(p["c"].try_cast("int").cast("string"), p["c"])))
    return exams.select(
        F.col("id").alias("exam_id"),
        F.array_join(pairs, ",").alias("answer_key"),
        C.json_length("questions").alias("question_count"),
    )


ANSWER_KEY_SQL = """
WITH q AS (
  SELECT id AS exam_id, unnest(CAST(json(questions) AS JSON[])) AS j FROM exams
)
SELECT e.id AS exam_id,
       coalesce((SELECT string_agg(json_extract_string(j, '$.id') || '=' || json_extract_string(j, '$.correctOptionId'), ','
                                   ORDER BY json_extract_string(j, '$.id') COLLATE "C")
                 FROM q WHERE q.exam_id = e.id), '') AS answer_key,
       coalesce(json_array_length(e.questions), 0)::INTEGER AS question_count
FROM exams e
"""


# ------------------------------------------------------------ exam slots and progress

def backfill_exam_slots(players: DataFrame, exams: DataFrame, attempts: DataFrame) -> DataFrame:
    """Player-by-exam rows missing from the attempts, with status 'not_started'.

    Each player row is expanded with the catalogue's ids in place; the attempted
    pairs are then removed with an anti join on both keys.
    """
    missing = backfill_missing(players.select(F.col("id").alias("player_id")), "player_id", exams.select(F.col("id").alias("exam_id")),
                               "exam_id", attempts.select("player_id", F.col("exam_record_id").alias("exam_id")))
    return missing.select("player_id", F.col("exam_id").cast("int"), F.lit("not_started").alias("status"))


BACKFILL_EXAM_SLOTS_SQL = """
SELECT p.id AS player_id, e.id AS exam_id, 'not_started' AS status
FROM players p CROSS JOIN exams e
WHERE NOT EXISTS (SELECT 1 FROM attempts a WHERE a.player_id = p.id AND a.exam_record_id = e.id)
"""

# Summary status precedence among a pair's attempts.
STATUS_PRECEDENCE = ["passed", "in_progress", "failed", "abandoned"]


def _status_rank(status: F.Column) -> F.Column:
    return F.array_position(F.array(*[F.lit(s) for s in STATUS_PRECEDENCE]), status)


def exam_summary(attempts: DataFrame) -> DataFrame:
    """Per (player, exam) in the attempts: summary status, best grade and attempt count."""
    ranked = attempts.select("player_id", F.col("exam_record_id").alias("exam_id"), "grade",
                             F.when(_status_rank(F.col("status")) > 0, _status_rank(F.col("status")))
                             .alias("rank"))
    agg = ranked.groupBy("player_id", "exam_id").agg(
        F.min("rank").alias("rank"), F.max("grade").alias("best_grade"), F.count(F.lit(1)).alias("attempts"))
    status = F.element_at(F.array(*[F.lit(s) for s in STATUS_PRECEDENCE]), F.col("rank").cast("int"))
    return agg.select("player_id", "exam_id", F.when(F.col("rank").isNotNull(), status).alias("status"),
                      "best_grade", F.col("attempts").cast("bigint"))


EXAM_SUMMARY_SQL = """
SELECT player_id, exam_record_id AS exam_id,
       CASE min(CASE status WHEN 'passed' THEN 1 WHEN 'in_progress' THEN 2 WHEN 'failed' THEN 3
                            WHEN 'abandoned' THEN 4 END)
            WHEN 1 THEN 'passed' WHEN 2 THEN 'in_progress' WHEN 3 THEN 'failed' WHEN 4 THEN 'abandoned' END AS status,
       max(grade) AS best_grade, count(*)::BIGINT AS attempts
FROM attempts GROUP BY 1, 2
"""


def exam_progress(players: DataFrame, exams: DataFrame, attempts: DataFrame) -> DataFrame:
    """A status for every player and every exam; 'not_started' where there is none."""
    pairs = with_every(players.select(F.col("id").alias("player_id")), exams.select(F.col("id").alias("exam_id")), "exam_id")
    summary = exam_summary(attempts).select("player_id", "exam_id", "status")
    return pairs.join(summary, ["player_id", "exam_id"], "left").select(
        "player_id", F.col("exam_id").cast("int"), F.coalesce("status", F.lit("not_started")).alias("status"))


EXAM_PROGRESS_SQL = """
WITH s AS (
  SELECT player_id, exam_record_id AS exam_id,
         min(CASE status WHEN 'passed' THEN 1 WHEN 'in_progress' THEN 2 WHEN 'failed' THEN 3
                         WHEN 'abandoned' THEN 4 END) AS r
  FROM attempts GROUP BY 1, 2
)
SELECT p.id AS player_id, e.id AS exam_id,
       CASE s.r WHEN 1 THEN 'passed' WHEN 2 THEN 'in_progress' WHEN 3 THEN 'failed' WHEN 4 THEN 'abandoned'
                ELSE 'not_started' END AS status
FROM players p CROSS JOIN exams e LEFT JOIN s ON s.player_id = p.id AND s.exam_id = e.id
"""


# ------------------------------------------------------------ census and first-per-group

CENSUS_TABLES = ["players", "exams", "attempts", "game_sessions", "session_players", "player_actions",
                 "resource_transactions", "samples", "logs", "envelopes", "calls", "heartbeats"]
CENSUS_ID_COLUMNS = {"exams": "id", "attempts": "id", "resource_transactions": "seq", "calls": "seq"}


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, and the smallest id where the table has an integer id."""
    parts = []
    for name, df in tables.items():
        id_col = CENSUS_ID_COLUMNS.get(name)
        min_id = F.min(F.col(id_col)).cast("bigint") if id_col else F.lit(None).cast("bigint")
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("rows"),
                            min_id.alias("min_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_census_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    tables = {}
    for name in CENSUS_TABLES:
        col = CENSUS_ID_COLUMNS.get(name)
        # A count reads no data columns; the id column is read only where needed.
        tables[name] = read_table(spark, root, name, [col] if col else [read_table(spark, root, name).columns[0]])
    return table_census(tables)


TABLE_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows, "
    + (f"min({CENSUS_ID_COLUMNS[t]})::BIGINT" if t in CENSUS_ID_COLUMNS else "NULL::BIGINT")
    + f" AS min_id FROM {t}" for t in CENSUS_TABLES)


def earliest_session_per_name(sessions: DataFrame) -> DataFrame:
    """Per session name, the session created first (ties to the smallest id)."""
    picked = earliest_per_group(sessions.select("name", F.col("id").alias("session_id"), "created_on_utc"),
                           ["name"], ["created_on_utc", "session_id"])
    return picked.select("name", "session_id", "created_on_utc")


EARLIEST_SESSION_PER_NAME_SQL = """
SELECT name, arg_min(id, (created_on_utc, id)) AS session_id, min(created_on_utc) AS created_on_utc
FROM game_sessions GROUP BY name
"""


def first_action_per_session(actions: DataFrame) -> DataFrame:
    """Per session with actions, its first action by start time (ties to the smallest id)."""
    picked = earliest_per_group(actions.select("session_id", F.col("id").alias("action_id"), "player_id",
                                          "started_at"),
                           ["session_id"], ["started_at", "action_id"])
    return picked.select("session_id", "action_id", "player_id", "started_at")


FIRST_ACTION_PER_SESSION_SQL = """
SELECT session_id, arg_min(id, (started_at, id)) AS action_id,
       arg_min(player_id, (started_at, id)) AS player_id, min(started_at) AS started_at
FROM player_actions GROUP BY session_id
"""


def utc_date(ts: str) -> F.Column:
    return C.utc_day(ts)


def as_of_default() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


# ------------------------------------------------------------ jobs over a folder of extracts

def exam_pass_rate_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    return exam_pass_rate(read_table(spark, root, "attempts", ["course_category", "status", "grade"]))


def answer_key_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    return answer_key(read_table(spark, root, "exams", ["id", "questions"]))


def backfill_exam_slots_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    return backfill_exam_slots(read_table(spark, root, "players", ["id"]), read_table(spark, root, "exams", ["id"]),
                               read_table(spark, root, "attempts", ["player_id", "exam_record_id"]))


def backfill_exam_slots_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Insert the missing player-by-exam slots into a slot table that holds the attempted pairs.

    A second run inserts nothing. Returns the rows inserted by this run.
    """
    from outpost.operators.merge import insert_if_absent
    from outpost.session import scratch_path
    from outpost.sources.store import TableStore
    store = TableStore(spark, store_root or scratch_path(spark, "exam_slots"))
    attempts = read_table(spark, root, "attempts", ["player_id", "exam_record_id", "status"])
    if not store.exists("exam_slots"):
        store.publish("exam_slots", attempts.select("player_id", F.col("exam_record_id").alias("exam_id"), "status")
                      .dropDuplicates(["player_id", "exam_id"]))
    return insert_if_absent(store, "exam_slots", backfill_exam_slots_from_extracts(spark, root),
                            ["player_id", "exam_id"])


def exam_summary_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    return exam_summary(read_table(spark, root, "attempts", ["player_id", "exam_record_id", "status", "grade"]))


def exam_progress_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    return exam_progress(read_table(spark, root, "players", ["id"]), read_table(spark, root, "exams", ["id"]),
                         read_table(spark, root, "attempts", ["player_id", "exam_record_id", "status", "grade"]))


def earliest_session_per_name_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    return earliest_session_per_name(read_table(spark, root, "game_sessions", ["id", "name", "created_on_utc"]))


def first_action_per_session_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    return first_action_per_session(read_table(spark, root, "player_actions",
                                               ["id", "session_id", "player_id", "started_at"]))
